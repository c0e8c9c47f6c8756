"""Reordering documents so that a model learns to fill in a missing middle.

A text is cut into prefix, middle and suffix, and the middle goes last, behind markers.
Where the cuts fall, and which documents stay as they are, depends on a digest of
``doc_id`` alone.

Each document leaves the scan as pieces of bounded size, keyed by the document and by
their position in the output.  One shuffle brings the pieces of a document together in
that order, and from there they stream: the output is digested piece by piece, its
markers are found again, and the parts between them are sorted back, inside the same
partition, into the order of the original text.  No task has to hold a document whole
after it was cut.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.shipping import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PIECE_CHARS = 1 << 16
PLAIN_FROM = 90
SUFFIX_FIRST_BELOW = 20
BATCH_CHARS = 1 << 22

#: What names a row: its id, a digest of its text, and a number that tells repeated rows apart.
ROW = ["doc_id", "version", "copy"]
FACTS = ["n", "form", "prefix_chars", "middle_chars"]
PIECE_SCHEMA = "doc_id long, version long, copy long, n long, form string, prefix_chars long, middle_chars long, position long, piece string"
#: Parts of the original text in their order there; what follows them carries the digest of the output.
PARTS = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
END = 3


def _rows(schema: str, rows: Iterator[tuple], text_at: int) -> Iterator[pa.RecordBatch]:
    """Record batches of about as much text as ``BATCH_CHARS``."""
    names = [f.split()[0] for f in schema.split(", ")]
    kinds = [pa.int64() if f.endswith("long") else pa.string() for f in schema.split(", ")]

    def batch(held: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)

    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[text_at] or "") + 64
        if chars >= BATCH_CHARS:
            yield batch(held)
            held, chars = [], 0
    if held:
        yield batch(held)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def choose_cuts(docs: DataFrame) -> DataFrame:
    """``docs`` with its text (null counts as empty), length, form and the lengths of prefix and middle."""
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | marked | (h[2] % 100 >= PLAIN_FROM)
    form = F.when(plain, "plain").when(h[3] % 100 < SUFFIX_FIRST_BELOW, "spm").otherwise("psm")
    n = F.char_length(text).cast("long")
    row = [F.col("doc_id").cast("long"), F.xxhash64(text).alias("version"), F.monotonically_increasing_id().alias("copy")]
    rows = docs.select(*row, n.alias("n"), form.alias("form"), h[0].alias("_a"), h[1].alias("_b"), text.alias("text"))
    ends = [F.col(c) % (F.col("n") + 1) for c in ("_a", "_b")]

    def unless_plain(value: Column) -> Column:
        return F.when(F.col("form") != "plain", value)

    first, second = F.least(*ends), F.greatest(*ends)
    return rows.select(*ROW, "n", "form", unless_plain(first).alias("prefix_chars"), unless_plain(second - first).alias("middle_chars"), "text")


def output_order(form: str, text: str, prefix: int | None, middle: int | None, size: int = PIECE_CHARS) -> Iterator[str]:
    """The output in pieces: markers, and runs of at most ``size`` characters."""
    if form == "plain":
        order = [("", 0, len(text))]
    else:
        cut = prefix + middle
        order = [(PREFIX, 0, prefix), (SUFFIX, cut, len(text)), (MIDDLE, prefix, cut)]
        if form == "spm":
            order[:2] = order[1::-1]
    for marker, start, end in order:
        yield marker + text[start : min(end, start + size)]
        for at in range(start + size, end, size):
            yield text[at : min(end, at + size)]


def fill_in_middle(docs: DataFrame, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """The reordered documents as pieces, sorted by document and ``position`` within each partition.

    Joined in the order of ``position``, the pieces of a row are its output.  The form is
    ``plain`` (the text as it is), ``psm`` (prefix, suffix, middle) or ``spm`` (suffix
    first).  Texts that are empty or hold a marker stay plain.  Null texts count as empty, a
    null id as an empty one; rows that repeat an id are documents of their own, told apart by
    ``version`` and ``copy``.  Other columns are ignored; no documents give no rows.
    """
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = ((*row[:-1], at, piece) for row in _read(batches) for at, piece in enumerate(output_order(row[4], row[7], *row[5:7], piece_chars)))
        yield from _rows(PIECE_SCHEMA, pieces, -1)

    pieces = choose_cuts(docs).mapInArrow(cut, PIECE_SCHEMA)
    return pieces.repartition("doc_id", "version").sortWithinPartitions(*ROW, "position")


def whole_outputs(pieces: DataFrame) -> DataFrame:
    """One row per document, with its reordered text whole in ``output``."""
    in_order = F.array_sort(F.collect_list(F.struct("position", "piece")))
    joined = F.array_join(F.transform(in_order, lambda p: p["piece"]), "")
    return pieces.groupBy(*ROW, *FACTS).agg(joined.alias("output")).drop("version", "copy")


def find_parts(pieces: Iterator[str]) -> Iterator[tuple[int, str]]:
    """The parts of a reordered text as (number of the part, run of text), by the markers in ``pieces``.

    A marker may lie across two pieces.
    """
    part, rest = 0, ""
    for piece in pieces:
        found = re.split(f"({PREFIX}|{SUFFIX}|{MIDDLE})", rest + piece)
        for text, marker in zip(found[::2], [*found[1::2], None]):
            if marker is None:
                tail = re.search(r"<[PSM]?\Z", text)
                cut = tail.start() if tail else len(text)
                text, rest = text[:cut], text[cut:]
            if text:
                yield part, text
            part = PARTS.get(marker, part)
    if rest:
        yield part, rest


def check_round_trip(pieces: DataFrame) -> DataFrame:
    """Digests of each output and of the text rebuilt from it, one row per document.

    ``pieces`` come as :func:`fill_in_middle` returns them.  The text is rebuilt from output
    and form alone.
    """
    back = "doc_id long, version long, copy long, n long, form string, prefix_chars long, middle_chars long, part long, position long, piece string"
    result = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
    document = itemgetter(*range(len(ROW)))

    def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for _, own in groupby(_read(batches), document):
                digest, facts = hashlib.sha256(), []

                def output() -> Iterator[str]:
                    for *first, _, piece in own:
                        facts[:] = first
                        digest.update(piece.encode())
                        yield piece

                first = next(text := output())
                whole = chain([first], text)
                parts = ((0, piece) for piece in whole) if facts[4] == "plain" else find_parts(whole)
                for at, (part, run) in enumerate(parts):
                    yield (*facts, part, at, run)
                yield (*facts, END, 0, digest.hexdigest())

        yield from _rows(back, rows(), -1)

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for _, own in groupby(_read(batches), document):
                digest = hashlib.sha256()
                for row in own:
                    if row[-3] == END:
                        yield (row[0], *row[3:7], row[-1], digest.hexdigest())
                    else:
                        digest.update(row[-1].encode())

        yield from _rows(result, rows(), -1)

    # The second sort needs no shuffle: all pieces of a document are in one partition already.
    return pieces.mapInArrow(take_apart, back).sortWithinPartitions(*ROW, "part", "position").mapInArrow(rebuild, result)

