"""DataFrame-to-DataFrame transformations.

Operators share these column names: ``doc_id`` identifies a document and may be of any orderable type,
``text`` is raw text, ``term`` is a token, and ``query_id`` identifies a query within a batch.
"""
