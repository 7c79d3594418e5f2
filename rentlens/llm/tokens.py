"""Token ids of whole texts, the distinct words of a slice encoded together."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rentlens.llm.pair_merging import PairMerger, joined_bytes

SLICE_BYTES = 4 << 20  # of text whose words are looked up together
CHARS = 0x250  # characters below this are lower-cased and parted by table
LETTER, MARK, DIGIT, OTHER = range(4)


def _byte_symbols() -> list[str]:
    """The characters by which byte-level vocabularies write the 256 bytes.

    Printable ones stand for themselves, the others for those from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(hidden)) for b in range(256)]


def _kind(char: str) -> int:
    """How the tokenizer parts ``char`` from its neighbours; ``OTHER`` for what it must see in its word."""
    lower = char.lower()
    if char in "'\u2019" or len(lower) != 1 or ord(lower) >= CHARS or unicodedata.normalize("NFC", char) != char or char.isspace():
        return OTHER
    return {"L": LETTER, "N": DIGIT}.get(unicodedata.category(char)[0], MARK)


def _take(flat: np.ndarray, counts: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The groups at ``places`` of ``flat``, whose groups have ``counts`` members, and their counts."""
    taken = counts[places]
    shift = (np.cumsum(counts) - counts)[places] - (np.cumsum(taken) - taken)
    return flat[np.arange(taken.sum()) + np.repeat(shift, taken)], taken


class WordIds:
    """Ids of texts as those of their words in a row, as little-endian unsigned 32-bit integers.

    For byte-level BPE tokenizers that lower-case, drop white space, and take runs of
    letters, runs of marks and single digits apart.  Words with an apostrophe, a special
    token or characters outside the Latin blocks are encoded by the tokenizer itself.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model, self.special = settings["model"], [t["content"] for t in settings.get("added_tokens", [])]
        parts = [text for text, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str("ab12!?c")]
        if parts != ["ab", "1", "2", "!?", "c"]:
            raise ValueError("only tokenizers that part letters, marks and single digits are supported")
        ids, end = model["vocab"], model["end_of_word_suffix"] or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([(ids[a], ids[b], ids[a.removesuffix(end) + b if end else a + b]) for a, b in merges], np.int64)
        rank = np.full(max(ids.values()) + 1, -1)
        rank[pairs[:, 2]] = np.arange(len(pairs))
        self.merger = PairMerger(*pairs.T, rank + 1)
        symbols = _byte_symbols()
        self.inside, self.last = (np.array([ids[c + suffix] for c in symbols], np.int32) for suffix in ("", end))
        self.kinds = np.array([_kind(chr(c)) for c in range(CHARS)] + [OTHER], np.uint8)
        lower = [ord(chr(c).lower()) if self.kinds[c] != OTHER else 0 for c in range(CHARS)]
        self.lower = np.array(lower + [0], np.int32)

    def encode(self, text: str) -> np.ndarray:
        """The ids of one text, by the tokenizer."""
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _encode_others(self, words: list[str]) -> list[np.ndarray]:
        """The ids of each word, by the tokenizer."""
        return [np.array(found.ids, np.int32) for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _merge(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of distinct pieces in a row, and their number per piece."""
        raw, sizes = np.frombuffer(joined_bytes(pieces), np.uint8), pc.binary_length(pieces).to_numpy(zero_copy_only=False)
        symbols, last = self.inside[raw], np.cumsum(sizes) - 1
        symbols[last] = self.last[raw[last]]
        return self.merger.merge(symbols, sizes.astype(np.int64))

    def _encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of distinct ``words`` in a row, and their number per word."""
        data = joined_bytes(words).decode()
        chars = np.minimum(np.frombuffer(data.encode("utf-32-le"), "<u4"), CHARS)
        sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        word, kinds = np.repeat(np.arange(len(words)), sizes), self.kinds[chars]
        odd = np.bincount(word[kinds == OTHER], minlength=len(words)) > 0
        for token in self.special:  # found by the tokenizer also inside a word
            odd |= pc.match_substring(words, token).to_numpy(zero_copy_only=False)
        plain = ~odd[word]
        word, kinds, chars = word[plain], kinds[plain], self.lower[chars[plain]]
        starts = np.r_[True, (word[1:] != word[:-1]) | (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)][:len(word)]
        # The characters' one or two bytes.
        wide = chars > 0x7F
        ends = np.cumsum(1 + wide)
        raw = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
        raw[ends - 1] = np.where(wide, 0x80 | chars & 0x3F, chars)
        raw[ends[wide] - 2] = 0xC0 | chars[wide] >> 6
        piece_ends = ends[np.r_[np.flatnonzero(starts)[1:] - 1, len(chars) - 1]] if len(chars) else ends
        # Words differ by capitals and marks more than by their pieces.
        pieces = pa.Array.from_buffers(pa.binary(), len(piece_ends), [
            None, pa.py_buffer(np.r_[0, piece_ends].astype(np.int32)), pa.py_buffer(raw)]).dictionary_encode()
        ids, counts = _take(*self._merge(pieces.dictionary), pieces.indices.to_numpy())
        counts = np.bincount(word[starts], weights=counts, minlength=len(words)).astype(np.int64)
        if odd.any():
            found = self._encode_others(words.filter(pa.array(odd)).to_pylist())
            counts[odd] = [len(x) for x in found]
            own = np.repeat(odd, counts)
            merged, ids = ids, np.zeros(len(own), np.int32)
            ids[~own], ids[own] = merged, np.concatenate(found)
        return ids, counts

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """All ids of each text in turn; none for a null or blank one."""
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE_BYTES, side="right")))
            words = pc.ascii_split_whitespace(texts.slice(at, end - at).fill_null(""))
            coded = words.flatten().dictionary_encode()
            ids, counts = _take(*self._encode(coded.dictionary), coded.indices.to_numpy())
            ids, ends = ids.astype("<u4"), np.cumsum(counts)
            bounds = np.r_[0, ends][words.offsets.to_numpy() - words.offsets[0].as_py()].tolist()
            yield from (ids[a:b] for a, b in zip(bounds, bounds[1:]))
            at = end


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The encoder of this Python worker for the tokenizer file ``path``."""
    return WordIds(path)


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``$TOKENIZER_DIR`` of the process that asks."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
