"""Jobs that prepare web text for training language models: filtering, deduplication, scanning
for secrets and benchmark text, archive records, token counts, encoding and vector search.

Every job takes DataFrames with the columns it names and ignores all others. A NULL text counts
as the empty text, repeated rows are separate documents, and an empty table gives an empty result.
"""
