"""Training-data operators: deduplication, extraction, tokenization, filtering
and layout of large text corpora. Each module holds one operator; ``jobs``
applies them to whole tables."""
