"""Column-level functions: text normalisation, counting, templates, hashing."""

from corpusmill.functions.text import (
    char_count,
    clip_tokens,
    estimate_tokens,
    extract_completion,
    format_eval_prompt,
    format_prompt,
    in_token_range,
    is_blank,
    json_line,
    key_hash_bucket,
    line_bytes,
    min_chars_after_strip,
    normalize_text,
    seeded_hash,
    split_by_key_hash,
    split_cut_points,
    split_label,
    truncate_chars,
    word_count,
)

__all__ = [
    "char_count",
    "in_token_range",
    "is_blank",
    "key_hash_bucket",
    "line_bytes",
    "min_chars_after_strip",
    "seeded_hash",
    "split_by_key_hash",
    "split_cut_points",
    "split_label",
]
