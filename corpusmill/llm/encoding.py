"""Fast exact encoding with the tokenizers library.

Byte-pair merging is by far the slowest part of encoding, yet a tokenizer never
merges across a word boundary.  :class:`PieceEncoder` therefore cuts texts at
single spaces between two words, runs the tokenizer's merges once for every
distinct word and puts the documents together from the results.  Words stay in Arrow arrays, so that only new
ones become Python strings.  The ids equal those of encoding the whole text in one call.  Texts that hold the string of an added token, such as an end-of-text mark, are encoded in
one call, since the tokenizer takes such strings out before it looks for words.  So are the few that hold a
character which stands in for a space or line break here.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Sequence
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# White space as either Python or a tokenizer's pattern may see it.
_SPACE = (
    r"[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
_ODD_SPACE = f"(^|{_SPACE}) | ({_SPACE}|$)"
# A space that isn't between two words stays inside its piece, under this stand-in.
_INNER = "\uffff"
_INNER_SPACE = re.compile(r"(?<!\S) | (?!\S)")
# The same for line breaks.
_ODD_LINE = _ODD_SPACE.replace(") | (", r")\n|\n(")
_INNER_LINE = "\ufffe"
_INNER_BREAK = re.compile(rf"(?<![^\s{_INNER}])\n|\n(?![^\s{_INNER}])")

# Words of byte-level vocabularies whose file states no pattern of its own.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_chars() -> np.ndarray:
    """Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    chars = np.arange(256, dtype="<u2")
    chars[others] = 256 + np.arange(len(others))
    return chars


_BYTE_CHARS = _byte_chars()


def _written(words: list[str]) -> list[str]:
    """The words as byte-level vocabularies write them, one character for each byte."""
    joined = "\0".join(words)
    chars = _BYTE_CHARS[np.frombuffer(joined.encode(), np.uint8)].tobytes().decode("utf-16-le")
    if joined.count("\0") == len(words) - 1:
        return chars.split(chr(_BYTE_CHARS[0]))
    ends = list(accumulate(len(w.encode()) + 1 for w in words))
    return [chars[a : b - 1] for a, b in zip([0, *ends], ends)]


_MARKS = ".,;:!?"
_MARKED = f"^[A-Za-z]+[{_MARKS}]$"

SLICE_BYTES = 8 << 20
CACHE_PIECES = 500_000
#: Rows to encode at once: the more, the fewer words are looked up again.
ENCODED_ROWS = 2048


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all elements of the ranges, one after another."""
    return np.arange(int(lengths.sum())) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def _mended(texts: pa.Array, odd: str, inner: re.Pattern, stand_in: str) -> pa.Array:
    """``texts`` with ``stand_in`` for what ``inner`` matches; only texts that match ``odd`` can have any."""
    found = pc.match_substring_regex(texts, odd)
    if not pc.any(found).as_py():
        return texts
    return pc.replace_with_mask(texts, found, pa.array([inner.sub(stand_in, t) for t in texts.filter(found).to_pylist()], texts.type))


class _Table:
    """Ids of known pieces: a growing flat array with the start and length of each piece."""

    def __init__(self):
        self.pieces = pa.array([], pa.large_string())
        self.ids = np.zeros(1 << 16, np.uint32)
        self.used = 0
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.uses = np.zeros(0, np.int32)  # lookups that asked for the piece

    def add(self, pieces: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Remember new pieces; returns their slots."""
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(self.used // 2 + 2 * len(ids), np.uint32)])
        self.ids[self.used : self.used + len(ids)] = ids
        first = len(self.pieces)
        self.pieces = pa.concat_arrays([self.pieces, pieces])
        self.starts = np.concatenate([self.starts, self.used + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.uses = np.concatenate([self.uses, np.zeros(len(pieces), np.int32)])
        self.used += len(ids)
        return np.arange(first, first + len(pieces))

    def find(self, pieces: pa.Array) -> np.ndarray:
        """Slots of the pieces, -1 for unknown ones."""
        return pc.fill_null(pc.index_in(pieces, value_set=self.pieces), -1).to_numpy().astype(np.int64)

    def common(self, most: int) -> _Table:
        """A new table of the ``most`` pieces that were asked for most often, without those asked for only once."""
        often = np.argsort(-self.uses, kind="stable")[:most]
        often = often[self.uses[often] > 1]
        n = self.lengths[often]
        table = _Table()
        table.add(self.pieces.take(pa.array(often)), self.ids[_ranges(self.starts[often], n)], n)
        return table


class PieceEncoder:
    """Encodes batches of texts, remembering the pieces it has seen.

    ``words`` cuts a piece into the units that the tokenizer merges within, and
    ``keeps_space`` tells whether a word's ids depend on the space before it, as in
    byte-level vocabularies.
    """

    #: What stands before the first word of every text.
    prefix = ""

    def __init__(self, tokenizer, words: regex.Pattern | None, keeps_space: bool):
        self.tokenizer = tokenizer
        added = tokenizer.get_added_tokens_decoder().values()
        # Tokens that are looked for in the normalized text may hide in any text; the empty string finds them all.
        self.added = ["" if t.normalized and tokenizer.normalizer else t.content for t in added]
        self.model = tokenizer.model
        self.words = words
        self.keeps_space = keeps_space
        # Nearly all pieces are letters, at most with a mark behind them; most patterns leave those whole.
        runs = ["aB", "Ab", "\u00c9\u6f22\u044f", "b" * 300]
        self.keeps_letters = words is not None and all(words.findall(r + m) == [r, *m] for r in runs for m in ["", *_MARKS])
        self.tables = {"": _Table(), " ": _Table()}
        #: Id of each mark by its byte, if a mark behind letters always gives one id of its own; else -1.
        self.marks = np.full(256, -1, np.int64)
        if self.keeps_letters:
            ids, n = self._encode_pieces([*_MARKS])
            if (n == 1).all():
                self.marks[list(_MARKS.encode())] = ids
        #: Id of a line break between two words, -1 if it gives none; None if texts can't be cut there.
        self.line: int | None = None
        if self.keeps_letters:
            ends, between = ["a", "7", "\u00e9", "'", *_MARKS], words.findall("a\nb")[1:-1]
            ids, _ = self._encode_pieces(["\n"])
            if len(ids) == len(between) < 2 and all(words.findall(f"{a}\n{b}") == [a, *between, b] for a in ends for b in ends):
                self.line = int(ids[0]) if len(ids) else -1

    def _normalize(self, pieces: list[str]) -> list[str]:
        if self.tokenizer.normalizer is None:
            return pieces
        joined = "\0".join(pieces)
        if joined.count("\0") == len(pieces) - 1 and max(joined, default="") < "\u0250":
            # Python's case rules and the tokenizer's agree on Latin letters.
            return unicodedata.normalize("NFC", joined).lower().split("\0")
        return [self.tokenizer.normalizer.normalize_str(p) for p in pieces]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of the words, and where those of each word end."""
        tokenize, ids, ends = self.model.tokenize, [], []
        for word in _written(words):
            ids += [t.id for t in tokenize(word)]
            ends.append(len(ids))
        return np.array(ids, np.uint32), np.array(ends, np.int64)

    def _cut(self, piece: str) -> Sequence[str]:
        """The words of a piece."""
        if self.keeps_letters:
            letters = piece[1:] if self.keeps_space and piece[:1] == " " else piece
            if letters.isalpha():
                return (piece,)
            if letters[-1:] in _MARKS and letters[:-1].isalpha():
                return piece[:-1], piece[-1]
        return self.words.findall(piece)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids and the number of ids of each piece."""
        cuts = list(map(self._cut, self._normalize(pieces)))
        words = list(chain.from_iterable(cuts))
        place = {w: k for k, w in enumerate(dict.fromkeys(words))}
        if not place:
            return np.zeros(0, np.uint32), np.zeros(len(pieces), np.int64)
        ids, ends = self._encode_words(list(place))
        lengths = np.diff(ends, prepend=0)
        own = np.fromiter(map(place.__getitem__, words), np.int64, len(words))
        after = np.r_[0, np.cumsum(lengths[own])][np.cumsum([0, *map(len, cuts)])]
        return ids[_ranges((ends - lengths)[own], lengths[own])], np.diff(after)

    def _lookup(self, words: pa.Array, lead: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and length, in the table of ``lead``, of the ids of each word, and the id of a mark behind it or -1."""
        coded = words.dictionary_encode()
        distinct, every = coded.dictionary, coded.indices.to_numpy()
        marks = np.full(len(distinct), -1, np.int64)
        if self.marks.max() >= 0:
            marked = pc.match_substring_regex(distinct, _MARKED)
            some = marked.to_numpy(zero_copy_only=False)
            ends = np.frombuffer(distinct.buffers()[1], np.int64)[distinct.offset + 1 :][: len(distinct)]
            if some.any():
                marks[some] = self.marks[np.frombuffer(distinct.buffers()[2], np.uint8)[ends[some] - 1]]
                distinct = pc.replace_with_mask(distinct, marked, pc.utf8_slice_codeunits(distinct.filter(marked), 0, -1))
        marks = marks[every]
        coded = distinct.dictionary_encode()
        distinct, every = coded.dictionary, coded.indices.to_numpy()[every]
        table = self.tables[lead]
        slots = table.find(distinct)
        if len(table.pieces) + np.count_nonzero(slots < 0) > CACHE_PIECES:
            table = self.tables[lead] = table.common(CACHE_PIECES // 2)
            slots = table.find(distinct)
        missing = slots < 0
        if missing.any():
            new = distinct.filter(pa.array(missing))
            pieces = new.to_numpy(zero_copy_only=False).tolist()
            if _INNER in (joined := "".join(pieces)) or _INNER_LINE in joined:
                pieces = [w.replace(_INNER, " ").replace(_INNER_LINE, "\n") for w in pieces]
            slots[missing] = table.add(new, *self._encode_pieces([lead + w for w in pieces] if lead else pieces))
        table.uses[slots] += 1
        slots = slots[every]
        return table.starts[slots], table.lengths[slots], marks

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.keeps_space:
            texts = _mended(texts, _ODD_SPACE, _INNER_SPACE, _INNER)
        if self.keeps_space and self.line is not None:
            texts = _mended(texts, _ODD_LINE, _INNER_BREAK, _INNER_LINE)
        split = pc.split_pattern(texts, " ")
        words, bounds = split.flatten(), np.asarray(split.offsets, np.int64)
        bounds = bounds - bounds[0]
        lead = " " if self.keeps_space else ""
        # Words without a space before them.
        bare = np.zeros(len(words), bool)
        bare[bounds[:-1]] = lead != self.prefix
        broken = np.zeros(len(words), bool)
        if self.line is not None:
            split = pc.split_pattern(words, "\n")
            words, lines = split.flatten(), np.asarray(split.offsets, np.int64)
            lines = lines - lines[0]
            inner = np.ones(len(words), bool)
            inner[lines[:-1]] = False
            bare = np.repeat(bare, np.diff(lines)) | (inner & self.keeps_space)
            broken = np.r_[inner[1:], False] & (self.line >= 0)
            bounds = lines[bounds]
        first = np.flatnonzero(bare)
        starts, lengths, marks = np.zeros((3, len(words)), np.int64)
        starts[~bare], lengths[~bare], marks[~bare] = self._lookup(words.filter(pa.array(~bare)), lead)
        if len(first):
            own, lengths[first], marks[first] = self._lookup(words.take(pa.array(first)), "")
        marked = marks >= 0
        sizes = lengths + marked + broken
        ends = np.cumsum(sizes)
        # The places of marks and line breaks first take what follows the word's ids in the table.
        out = self.tables[lead].ids.take(_ranges(starts, sizes), mode="clip")
        if len(first):
            n = lengths[first]
            out[_ranges(ends[first] - sizes[first], n)] = self.tables[""].ids[_ranges(own, n)]
        out[(ends - broken)[marked] - 1] = marks[marked]
        if broken.any():
            out[ends[broken] - 1] = self.line
        return out, np.diff(np.r_[0, ends][bounds])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one flat array, and the number of ids of each; null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = np.zeros(len(texts), bool)
        for token in [*self.added, _INNER, _INNER_LINE]:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        if not whole.any():
            return self._encode_plain(texts)
        results = [self._encode_plain(texts.filter(pa.array(~whole))), self._encode_whole(texts.filter(pa.array(whole)).to_pylist())]
        lengths = np.zeros(len(texts), np.int64)
        for mask, (_, n) in zip((~whole, whole), results):
            lengths[mask] = n
        ids, from_whole = np.zeros(int(lengths.sum()), np.uint32), np.repeat(whole, lengths)
        for mask, (found, _) in zip((~from_whole, from_whole), results):
            ids[mask] = found
        return ids, lengths

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts as the tokenizer itself encodes them."""
        ids = [np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, np.uint32) for t in texts]
        return np.concatenate(ids), np.array([len(x) for x in ids], np.int64)

    def _encode_plain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        cuts = [0, *(1 + np.flatnonzero(np.diff(sizes // SLICE_BYTES))), len(texts)]
        parts = [self._encode_slice(texts.slice(a, b - a)) for a, b in zip(cuts, cuts[1:]) if b > a]
        if not parts:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


_LOADED: dict[str, PieceEncoder] = {}


def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a byte-level tokenizer file, loaded once per worker process."""
    if path not in _LOADED:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        steps = json.loads(tokenizer.to_str())["pre_tokenizer"]
        steps = steps.get("pretokenizers", [steps])
        pattern = next((s["pattern"]["Regex"] for s in steps if s["type"] == "Split"), BYTE_LEVEL_WORDS)
        ids = [tokenizer.encode(t, add_special_tokens=False).ids for t in ("a", " a")]
        _LOADED[path] = PieceEncoder(tokenizer, regex.compile(pattern), keeps_space=ids[0] != ids[1])
    return _LOADED[path]
