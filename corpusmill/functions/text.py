"""Column expressions for text cleaning, token estimation and templating.

Every function here returns a :class:`pyspark.sql.Column` built only from Spark
SQL built-ins, so the expressions run inside whole-stage code generation on the
executors.  ``whitespace`` selects between the two notions of white space used by
the pipelines: ``"space"`` (U+0020 only) and ``"unicode"`` (the 29 characters of
:data:`corpusmill.config.WHITESPACE`).
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpusmill.config import (
    COMPLETION_CHARS,
    EVAL_PROMPT_PREFIX,
    EVAL_PROMPT_SUFFIX,
    MAX_TOKENS,
    MIN_TOKENS,
    SEED,
    SPLIT_NAMES,
    SPLIT_WEIGHTS,
    TOKENS_PER_WORD,
    TRAIN_PROMPT_PREFIX,
    TRAIN_PROMPT_SUFFIX,
    TRAINING_MAX_CHARS,
    WHITESPACE,
    WHITESPACE_CLASS,
)

_NON_SPACE_CHAR = "[^" + WHITESPACE_CLASS + "]"
HASH_BUCKETS = 10_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _check_whitespace(whitespace: str) -> None:
    if whitespace not in ("space", "unicode"):
        raise ValueError(f"whitespace must be 'space' or 'unicode', not {whitespace!r}")


def normalize_text(c: Column | str, whitespace: str = "space") -> Column:
    """Remove leading and trailing white space; inner white space and case stay.

    ``"space"`` removes U+0020 only, so tabs and newlines at the ends survive.
    """
    _check_whitespace(whitespace)
    c = _col(c)
    if whitespace == "space":
        return F.trim(c)
    return F.btrim(c, F.lit(WHITESPACE))


def is_blank(c: Column | str, whitespace: str = "space") -> Column:
    """True when the text is null, empty, or white space only."""
    _check_whitespace(whitespace)
    c = _col(c)
    if whitespace == "space":
        return c.isNull() | (F.trim(c) == F.lit(""))
    return c.isNull() | ~c.rlike(_NON_SPACE_CHAR)


def word_count(c: Column | str, whitespace: str = "space") -> Column:
    """Count words.

    ``"space"``: pieces between single U+0020 characters, empty pieces included
    (``"a  b"`` gives 3, ``""`` gives 1).  ``"unicode"``: runs of
    non-white-space characters (``""`` gives 0).  Null text gives null.
    """
    _check_whitespace(whitespace)
    c = _col(c)
    if whitespace == "space":
        # Pieces = spaces + 1.  Counting the bytes a removal of spaces saves is a
        # single copy of the text, cheaper than building the array of pieces.
        spaces = F.octet_length(c) - F.octet_length(F.replace(c, F.lit(" "), F.lit("")))
        return (spaces + F.lit(1)).cast("int")
    # Map every white-space character to U+0020, split at single spaces (a plain
    # character split, no regular expression) and count the non-empty pieces.
    spaced = F.translate(c, WHITESPACE, " " * len(WHITESPACE))
    return F.when(c.isNotNull(), F.size(F.array_remove(F.split(spaced, " ", -1), F.lit(""))))


def estimate_tokens(
    c: Column | str,
    whitespace: str = "space",
    factor: str | float | Decimal = TOKENS_PER_WORD,
    normalize: bool = True,
) -> Column:
    """Estimated tokens: ``factor`` times the word count, truncated toward zero.

    The multiplication is done in exact decimal arithmetic, so 395 words give 513
    (513.5 truncated).  With ``normalize`` the text is first trimmed the same way
    the profile trims it.
    """
    c = _col(c)
    text = normalize_text(c, whitespace) if normalize else c
    words = word_count(text, whitespace)
    return F.floor(words * F.lit(Decimal(str(factor)))).cast("int")


def in_token_range(tokens: Column | str, lo: int = MIN_TOKENS, hi: int = MAX_TOKENS) -> Column:
    """``lo <= tokens <= hi``, both ends inclusive; null input gives null (not kept).

    Written as ``|2 t - (lo + hi)| <= hi - lo`` so that ``tokens`` appears once:
    when the optimizer inlines the estimate into a filter it is computed once,
    not once per bound.
    """
    tokens = _col(tokens)
    return F.abs(tokens.cast("long") * F.lit(2) - F.lit(lo + hi)) <= F.lit(hi - lo)


def clip_tokens(tokens: Column | str, lo: int = MIN_TOKENS, hi: int = MAX_TOKENS) -> Column:
    """Clamp a token count into ``lo..hi``; null stays null."""
    tokens = _col(tokens)
    return F.when(tokens.isNotNull(), F.least(F.greatest(tokens, F.lit(lo)), F.lit(hi)))


def format_prompt(
    c: Column | str,
    prefix: str = TRAIN_PROMPT_PREFIX,
    suffix: str = TRAIN_PROMPT_SUFFIX,
) -> Column:
    """Wrap the text in a prompt template; null text gives a null prompt."""
    return F.concat(F.lit(prefix), _col(c), F.lit(suffix))


def format_eval_prompt(c: Column | str) -> Column:
    """The evaluation prompt around a question, without a final newline."""
    return format_prompt(c, EVAL_PROMPT_PREFIX, EVAL_PROMPT_SUFFIX)


def truncate_chars(c: Column | str, n: int = TRAINING_MAX_CHARS) -> Column:
    """The first ``n`` code points; a character outside the BMP counts as one."""
    return F.substring(_col(c), 1, n)


def char_count(c: Column | str) -> Column:
    """Number of Unicode code points."""
    return F.char_length(_col(c))


def min_chars_after_strip(c: Column | str, more_than: int) -> Column:
    """True when the text, stripped of all white space at both ends, is longer than ``more_than``."""
    c = _col(c)
    return c.isNotNull() & (F.char_length(normalize_text(c, "unicode")) > F.lit(more_than))


def extract_completion(response: Column | str, prompt: Column | str, n: int = COMPLETION_CHARS) -> Column:
    """The up to ``n`` code points that follow the first ``length(prompt)`` ones.

    The prefix is taken by position and not compared with the prompt, as a model
    echoes its prompt before continuing.  Empty when the response is no longer
    than the prompt; null when either side is null.
    """
    response, prompt = _col(response), _col(prompt)
    return response.substr(F.char_length(prompt) + F.lit(1), F.lit(n))


def json_line(*cols: str) -> Column:
    """One JSON object per record with the given keys in order; nulls are written as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def line_bytes(line: Column | str) -> Column:
    """UTF-8 size of a line plus one byte for its newline."""
    return (F.octet_length(_col(line)) + F.lit(1)).cast("long")


def key_hash_bucket(key: Column | str, seed: int = SEED, buckets: int = HASH_BUCKETS) -> Column:
    """A bucket in ``[0, buckets)`` that depends only on the key's value and the seed.

    The first 32 bits of ``md5(seed ":" key)`` are taken modulo ``buckets``;
    every null key hashes to the same bucket, through a prefix no real key can
    produce.  md5 makes the assignment reproducible in any engine.
    """
    key = _col(key).cast("string")
    text = F.when(key.isNull(), F.lit(f"{seed}|null")).otherwise(F.concat(F.lit(f"{seed}:"), key))
    return F.pmod(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long"), F.lit(buckets))


def split_cut_points(weights=SPLIT_WEIGHTS, buckets: int = HASH_BUCKETS) -> list[int]:
    """Cumulative cut points of ``weights`` over ``buckets`` slots, exact in rationals."""
    fractions = [Fraction(w).limit_denominator(10**9) if not isinstance(w, Fraction) else w for w in weights]
    total = sum(fractions)
    if total <= 0 or any(f < 0 for f in fractions):
        raise ValueError("split weights must be non-negative and sum to a positive value")
    cuts, running = [], Fraction(0)
    for f in fractions[:-1]:
        running += f / total
        cuts.append(int(running * buckets))
    return cuts


def split_label(slot: Column | str, cuts: list[int], names=SPLIT_NAMES) -> Column:
    """Name the split of a slot number given ascending cut points."""
    slot = _col(slot)
    expr = None
    for cut, name in zip(cuts, names):
        expr = F.when(slot < F.lit(cut), F.lit(name)) if expr is None else expr.when(slot < F.lit(cut), F.lit(name))
    return expr.otherwise(F.lit(names[len(cuts)])) if expr is not None else F.lit(names[0])


def split_by_key_hash(key: Column | str, seed: int = SEED, weights=SPLIT_WEIGHTS, names=SPLIT_NAMES) -> Column:
    """Split name as a function of the key and the seed only."""
    return split_label(key_hash_bucket(key, seed), split_cut_points(weights), names)


def seeded_hash(key: Column | str, seed: int = SEED) -> Column:
    """A 64-bit pseudo-random value fixed by the seed and the key."""
    return F.xxhash64(F.lit(seed).cast("long"), _col(key))
