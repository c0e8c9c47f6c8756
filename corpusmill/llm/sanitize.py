"""Removal of personal data, and of the terms that give it away.

Patterns find the protected entities: e-mail addresses, IP addresses, card numbers and
phone numbers.  Words of the documents that hold an entity may reveal it even when it is
masked, wherever they stand.  How much word t tells about entity c is their pointwise
mutual information, estimated from the documents of the whole corpus that hold both;
relative to the information content of c it is

    disclosure = PMI(c; t) / IC(c) = 1 + log(p(c | t)) / -log(p(c))

where 1 means that t never occurs without c.  Terms above ``generalise_at`` give way to a
general word, terms above ``remove_at`` are removed, each time they occur in a document
that holds the entity.  Two different texts with both are the least evidence; copies of one
text show nothing, nor do so few texts that a word may well have met a frequent entity in
all of them by chance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.expressions import let, running
from corpusmill.session import checkpointed

KINDS = ("email", "ip", "card", "phone")
# Matches start where a run of their characters starts or the last match ended, and never back up: time stays linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for a pattern to be worth trying.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){15}", "phone": r"\+[0-9]"}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
TERM = r"[\p{L}\p{N}]{3,}"
BLOCK_CHARS = 256

MIN_TEXTS = 2
# How likely a word that has nothing to do with an entity may be to occur in documents with it only.
CHANCE = 0.01
GENERALISE_AT = 0.9
REMOVE_AT = 0.97
LABELS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "general": "[TERM]", "removed": ""}


def locate(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: array of (start, end, value), in code points, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), 1)
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    matches = F.zip_with(
        found, gaps, lambda m, gap: F.struct(m.alias("value"), F.char_length(m).alias("length"), F.char_length(gap).alias("gap"))
    )

    def place(matches: Column) -> Column:
        ends = running(F.transform(matches, lambda m: m["gap"] + m["length"]), lambda a, b: a + b)
        return F.zip_with(
            matches, ends, lambda m, end: F.struct((end - m["length"]).alias("start"), end.alias("end"), m["value"].alias("value"))
        )

    return let(matches, place)


def passes_luhn(digits: Column) -> Column:
    """Whether the checksum of a string of digits is right."""
    backwards = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        doubled = F.substring(backwards, i, F.lit(1)).cast("int") * (F.lit(2) - i % 2)
        return total + doubled - F.when(doubled > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), add) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.char_length(digits).between(16, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.char_length(digits).between(8, 15)
    return F.lit(True)


def _of_kind(text: Column, kind: str) -> Column:
    valid = F.filter(locate(text, PATTERNS[kind]), lambda m: is_valid(kind, m["value"]))
    named = F.transform(valid, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"], m["end"], m["value"]))
    return F.when(text.rlike(HINTS[kind]), named).otherwise(F.array())


def entities(text: Column) -> Column:
    """All protected entities of a text by kind, then start: array of (kind, start, end, value)."""
    return F.concat(*[_of_kind(text, kind) for kind in KINDS])


def _terms(text: Column) -> Column:
    """The different words of a text, in lower case."""
    plain = F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    return F.array_distinct(F.filter(F.split(plain, " "), lambda w: F.char_length(w) >= 3))


def _disclosure(together: Column, with_term: Column, with_entity: Column, total: int) -> Column:
    """PMI over information content, from numbers of documents."""
    return 1 + F.log(together / with_term) / F.log((total + 1) / with_entity)


def _holders(found: DataFrame, min_texts: int) -> DataFrame:
    """``version``, ``group`` and ``with_entity``: the entities of each text that enough texts hold.

    Entities that the same texts hold share their terms, so they form one group.
    """
    values = F.array_distinct(F.transform("spans", lambda s: F.xxhash64(s["kind"], s["value"])))
    held = found.select("version", "copies", F.explode(values).alias("entity"))
    held = held.groupBy("entity", "version").agg(F.sum("copies").alias("copies"))
    named = held.groupBy("entity").agg(
        F.count("*").alias("texts"), F.sum("copies").alias("with_entity"), F.bit_xor("version").alias("versions")
    )
    named = named.filter(F.col("texts") >= min_texts).select("entity", "with_entity", F.xxhash64("texts", "versions").alias("group"))
    return held.join(named, "entity").select("version", "group", "with_entity").distinct()


def disclosing_terms(docs: DataFrame, found: DataFrame, min_texts: int, generalise_at: float, remove_at: float) -> DataFrame:
    """``version`` and ``term`` of the disclosing terms of each text, with the ``kind`` of what becomes of them."""
    total = docs.count()
    # Words that a document holds only as parts of its entities don't count as words of it.
    counts = docs.select(F.explode(_terms(F.col("text"))).alias("term"), F.lit(1).cast("long").alias("n"))
    counts = counts.union(found.select(F.explode("inner"), -F.col("copies")))
    counts = counts.groupBy("term").agg(F.sum("n").alias("with_term")).filter(F.col("with_term") >= min_texts)

    holders = checkpointed(_holders(found, min_texts), "holders")
    texts = found.groupBy("version").agg(F.first("terms").alias("terms"), F.sum("copies").alias("copies"))
    texts = texts.join(holders.select("version").distinct(), "version", "left_semi")
    spoken = texts.select("version", "copies", F.explode("terms").alias("term")).join(counts, "term")
    # What a term could tell at most leaves out the words that are common elsewhere.
    most = _disclosure(F.least("with_entity", "with_term"), F.col("with_term"), F.col("with_entity"), total)
    pairs = checkpointed(spoken.join(holders, "version").filter(most >= generalise_at), "pairs")

    scored = pairs.groupBy("group", "term", "with_term", "with_entity").agg(F.count("*").alias("texts"), F.sum("copies").alias("together"))
    evident = (F.col("texts") >= min_texts) & (F.pow(F.col("with_entity") / total, F.col("texts")) <= CHANCE)
    disclosure = _disclosure(F.col("together"), F.col("with_term"), F.col("with_entity"), total)
    kind = F.when(disclosure >= remove_at, "removed").otherwise("general")
    disclosing = scored.filter(evident & (disclosure >= generalise_at)).select("group", "term", kind.alias("kind"))
    return pairs.join(disclosing, ["group", "term"]).groupBy("version", "term").agg(F.max("kind").alias("kind"))


def find_spans(
    docs: DataFrame,
    min_texts: int = MIN_TEXTS,
    generalise_at: float = GENERALISE_AT,
    remove_at: float = REMOVE_AT,
) -> DataFrame:
    """What has to go from each document that holds personal data.

    Returns ``doc_id``, ``version`` (a hash of the text, which tells rows with a repeated
    id apart), ``spans`` with the entities and ``terms`` with the disclosing words, both
    as arrays of (kind, start, end).  Documents without personal data have no row.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), "text", entities(F.col("text")).alias("spans"))
    found = texts.filter(F.size("spans") > 0).groupBy("doc_id", "version")
    found = found.agg(F.first("text").alias("text"), F.first("spans").alias("spans"), F.count("*").alias("copies"))
    found = found.withColumn("plain", blank(F.col("text"), F.col("spans"))).withColumn("terms", _terms(F.col("plain")))
    found = found.withColumn("inner", F.array_except(_terms(F.col("text")), "terms")).drop("text")
    found = checkpointed(found, "entities")
    marks = checkpointed(disclosing_terms(docs.select("text"), found, min_texts, generalise_at, remove_at), "marks")

    # Every place of a disclosing term, once per text; parts of entities are blank and go with the entity.
    marked = found.select("version", "plain").join(marks.select("version").distinct(), "version", "left_semi").dropDuplicates(["version"])
    places = marked.select("version", F.explode(locate(F.col("plain"), TERM)).alias("word"))
    places = places.select("version", F.lower("word.value").alias("term"), "word.start", "word.end").join(marks, ["version", "term"])
    terms = places.groupBy("version").agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("terms"))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    spans = F.transform("spans", lambda s: F.struct(s["kind"], s["start"], s["end"]))
    return found.drop("terms").join(terms, "version", "left").select(
        "doc_id", "version", spans.alias("spans"), F.coalesce("terms", none).alias("terms")
    )


def _rewrite(text: Column, spans: Column, written: Callable[[Column, Column], Column]) -> Column:
    """``text`` with ``written(span, at)`` for every span, where ``at`` is how far the spans before it reach.

    Spark finds a place in a string by counting from its start, so the text is first
    cut into short blocks and every gap is taken from the blocks that hold it.
    """
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    blocks = F.regexp_extract_all(text, F.lit(f"(?s)(.{{1,{BLOCK_CHARS}}})"), 1)

    def cut(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK_CHARS).cast("int")
        n = F.floor((end - 1) / BLOCK_CHARS).cast("int") - first + 1
        part = F.array_join(F.slice(blocks, first + 1, n), "")
        return F.when(end > start, F.substring(part, start % BLOCK_CHARS + 1, end - start)).otherwise("")

    def write(parts: Column) -> Column:
        ordered, blocks, reach = parts["ordered"], parts["blocks"], parts["reach"]

        def before(i: Column) -> Column:
            return F.coalesce(F.get(reach, i - 1), F.lit(0))

        pieces = F.transform(
            ordered, lambda s, i: let(before(i), lambda at: F.concat(cut(blocks, at, s["start"]), written(s, at)))
        )
        return F.concat(F.array_join(pieces, ""), cut(blocks, before(F.size(ordered)), F.char_length(text)))

    reach = running(F.transform(ordered, lambda s: s["end"]), F.greatest)
    return let(F.struct(ordered.alias("ordered"), blocks.alias("blocks"), reach.alias("reach")), write)


def mask(text: Column, spans: Column, labels: dict[str, str] = LABELS) -> Column:
    """``text`` with every span replaced by the label of its kind; of overlapping spans the first gives the label."""
    names = F.create_map(*[F.lit(x) for pair in labels.items() for x in pair])
    return _rewrite(text, spans, lambda s, at: F.when(s["start"] >= at, names[s["kind"]]).otherwise(""))


def blank(text: Column, spans: Column) -> Column:
    """``text`` with spaces in place of all characters of the spans, so that the others keep their places."""
    return _rewrite(text, spans, lambda s, at: F.repeat(F.lit(" "), F.greatest(s["end"] - F.greatest(s["start"], at), F.lit(0))))


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with the arrays ``__spans`` and ``__terms`` of :func:`find_spans`, null where there are none."""
    found = spans.select(
        F.col("doc_id").alias("__id"), F.col("version").alias("__version"), F.col("spans").alias("__spans"), F.col("terms").alias("__terms")
    )
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__version"))
    return docs.join(found.hint("shuffle_hash"), same, "left").drop("__id", "__version")


def sanitize_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and disclosing terms masked in ``text``.

    Null and empty texts stay as they are; other columns pass through.
    """
    marked = with_spans(docs, find_spans(docs))
    clean = F.when(F.col("__spans").isNull(), F.col("text")).otherwise(mask(F.col("text"), F.concat("__spans", "__terms")))
    return marked.select(*[clean.alias(c) if c == "text" else F.col(c) for c in docs.columns])
