"""Column expressions: tokenizers, strict numbers, Avro datums, ids and line formats."""
