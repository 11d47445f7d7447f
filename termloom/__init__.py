"""Word counts, common words and TF-IDF search over large document collections, on PySpark."""

from termloom.operators.overlap import common_terms, common_word_totals
from termloom.operators.ranking import rank_documents, rank_terms, top_documents
from termloom.operators.scoring import relevance, relevance_by_query
from termloom.operators.tokens import (
    document_postings,
    term_frequency,
    tokenize,
    union_postings,
    word_count,
)
from termloom.operators.weights import (
    document_count,
    document_frequency,
    document_norm,
    normalize,
    tfidf,
)
from termloom.operators.word_lists import match_terms, remove_stopwords
from termloom.plans.common_words import common_words, run_common_words
from termloom.plans.search import (
    ASCII,
    UNICODE,
    Corpus,
    build_index,
    run_search,
    run_search_in_stages,
    search,
)
from termloom.session import build_session
from termloom.sources.folders import read_corpus, read_text
from termloom.sources.index_files import load_index, save_index
from termloom.sources.ranked_files import write_ranked_tsv, write_ranked_tuples
from termloom.sources.word_files import read_word_lines, read_word_tokens

__all__ = [
    "ASCII",
    "UNICODE",
    "Corpus",
    "build_index",
    "build_session",
    "common_terms",
    "common_word_totals",
    "common_words",
    "document_count",
    "document_frequency",
    "document_norm",
    "document_postings",
    "load_index",
    "match_terms",
    "normalize",
    "rank_documents",
    "rank_terms",
    "read_corpus",
    "read_text",
    "read_word_lines",
    "read_word_tokens",
    "relevance",
    "relevance_by_query",
    "remove_stopwords",
    "run_common_words",
    "run_search",
    "run_search_in_stages",
    "save_index",
    "search",
    "term_frequency",
    "tfidf",
    "tokenize",
    "top_documents",
    "union_postings",
    "word_count",
    "write_ranked_tsv",
    "write_ranked_tuples",
]
