from __future__ import annotations

import os

import pytest
import sentencepiece

from termloom.llm.piece_model import DEFAULT_MODEL_NAME, PieceModel


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return PieceModel.load()


@pytest.fixture(scope="session")
def library_model() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_NAME)
    )
