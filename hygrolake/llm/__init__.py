"""Training-data preparation: documents, web pages and embeddings at corpus scale.

Every operator takes DataFrames and named parameters and returns a DataFrame;
:mod:`hygrolake.llm.queries` applies each one to the stored tables.  Nothing
outside this subpackage imports it.
"""
