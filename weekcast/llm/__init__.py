"""Operators that turn raw text tables into language-model training data:
chat formatting, near-duplicate joins, decontamination, toxicity, quality
rules, tokenization, token files, sharding, HTML extraction, licence scans."""
