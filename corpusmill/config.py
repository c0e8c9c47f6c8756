"""Constants and the two pipeline profiles.

The corpus is cleaned in one of two flavours that differ in how they treat white
space, which duplicate survives, how the mean length is reported and how the
80/10/10 split is drawn.  Both flavours share every operator; a :class:`Profile`
only selects options.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from fractions import Fraction

# The 29 characters Python's str.isspace() accepts, in code-point order:
# U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regular-expression character-class body.
WHITESPACE_CLASS = (
    r"\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# Prompt templates, byte for byte: training text is wrapped as the question with
# an empty answer; the evaluation prompt uses other wording and no final newline.
TRAIN_PROMPT_PREFIX = "Below is a tech support question. Write a helpful response.\n\n### Question:\n"
TRAIN_PROMPT_SUFFIX = "\n\n### Answer:\n"
EVAL_PROMPT_PREFIX = "Below is a tech support question. Write a clear and helpful response.\n\n### Question:\n"
EVAL_PROMPT_SUFFIX = "\n\n### Answer:"
QUESTION_HEADING = "### Question:"

TOKENS_PER_WORD = "1.3"
MIN_TOKENS = 10
MAX_TOKENS = 512
SPLIT_NAMES = ("train", "val", "test")
SPLIT_WEIGHTS = (Fraction(8, 10), Fraction(1, 10), Fraction(1, 10))
SEED = 42
SAMPLE_RECORDS = 500_000
SHARD_BYTES = 50 * 1024 * 1024
TRAINING_MIN_CHARS = 50
TRAINING_MAX_CHARS = 600
COMPLETION_CHARS = 200
NOTEBOOK_RECORDS = 31_077
MICRO_BATCH = 4
ACCUMULATION = 4

# Stage names of the long statistics table, in report order.
FUNNEL_METRICS = (
    "01_total_raw",
    "02_after_null_removal",
    "03_after_deduplication",
    "04_after_length_filter",
    "05_train_samples",
    "06_val_samples",
    "07_test_samples",
)


@dataclass(frozen=True)
class Profile:
    """Options that distinguish the cluster and the local cleaning runs.

    whitespace: ``"space"`` trims and splits on U+0020 only; ``"unicode"`` uses
        every white-space character.
    dedup: ``"any"`` keeps one row per id (we keep the lowest order value so that
        reruns agree); ``"first"`` keeps the row first in source order.
    mean: ``"exact"`` reports a double mean; ``"floor"`` the floored integer mean.
    split: ``"by_key"`` hashes the id, ``"random"`` draws per row, ``"exact"``
        cuts a seeded shuffle at exact sizes.
    limit: optional first-n records taken before cleaning.
    columns: output columns, in order.
    """

    name: str
    whitespace: str = "space"
    dedup: str = "any"
    mean: str = "exact"
    split: str = "by_key"
    limit: int | None = None
    columns: tuple[str, ...] = ("id", "text", "formatted_text", "total_tokens")
    min_tokens: int = MIN_TOKENS
    max_tokens: int = MAX_TOKENS
    factor: str = TOKENS_PER_WORD
    seed: int = SEED
    weights: tuple[Fraction, ...] = field(default=SPLIT_WEIGHTS)

    def with_options(self, **changes) -> "Profile":
        values = {**self.__dict__, **changes}
        return Profile(**values)


CLUSTER = Profile(name="cluster")
LOCAL = Profile(
    name="local",
    whitespace="unicode",
    dedup="first",
    mean="floor",
    split="exact",
    columns=("id", "text", "created", "total_tokens", "formatted_text"),
)
