"""Text preprocessing for LLM training: extraction, deduplication, filtering and tokenization.

Every operator treats null text as empty, processes texts without truncation, and returns an empty
result with the usual schema for empty input. Only the columns named in the arguments are
interpreted, so other columns may have any name. Nothing outside this package imports it.
"""
