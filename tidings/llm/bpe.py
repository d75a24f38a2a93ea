"""Byte-pair encoding of whole texts, cut at boundaries that no token can cross.

Two neighbouring bytes that stand side by side in no token of the vocabulary
can never be merged. Every such pair marks a certain cut: the fragments
between cuts are encoded independently and their ids concatenated, which gives
exactly the ids of the whole word. Fragments and words repeat, so each task
remembers a bounded number of them.

The tokenizer must split at white space, as its definition file states; the
file's text (a vocabulary of a few megabytes) travels with the tasks.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from operator import add
from struct import pack

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tidings.llm.text_blocks import TextBlock, map_texts

REMEMBERED_WORDS = 300_000

FIELDS = StructType([
    StructField("n_tokens", LongType()),
    StructField("ids", BinaryType()),
    StructField("decoded", StringType()),
])

#: Control characters that Python takes for white space but tokenizers do not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_SPACES = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")

#: Characters whose composed and lower-case forms are the same in every Unicode version are those before this range.
_BEYOND_LATIN = re.compile("[\u0250-\U0010ffff]")
_LATIN = {kind: "".join(f"\\u{c:04x}" for c in range(0x250) if unicodedata.category(chr(c))[0] == kind) for kind in "LN"}

#: Byte-level tokenizers write printable bytes as themselves and the others, in order, from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_LETTERS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class FragmentEncoder(dict):
    """Maps a word to its packed ids, computed when first asked for.

    A word is a pre-tokenized piece of a Latin text where the definition's
    split pattern can be applied directly, else a run without white space.
    """

    def __init__(self, definition: str):
        super().__init__()
        parts = json.loads(definition)
        model = parts["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.tokenizer = Tokenizer.from_str(definition)
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = {token.content: i for i, token in added.items()}
        self.split_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.inner = BPE(model["vocab"], merges)
        self.last = BPE(model["vocab"], merges, end_of_word_suffix=self.suffix) if self.suffix else self.inner
        self.joined, self.joined_last = set(), set()
        for token in model["vocab"]:
            ends_word = bool(self.suffix) and token.endswith(self.suffix)
            letters = token[:-len(self.suffix)] if ends_word else token
            pairs = [letters[i:i + 2] for i in range(len(letters) - 1)]
            if ends_word and pairs:
                self.joined_last.add(pairs.pop())
            self.joined.update(pairs)
        if not self.suffix:
            self.joined_last = self.joined
        self.normalize = getattr(self.tokenizer.normalizer, "normalize_str", lambda text: text)
        self.pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.pieces = self._direct_pattern(parts)
        self.runs: dict[str, bytes] = {}
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.tokens = [self.tokenizer.id_to_token(i) for i in range(size)]

    @staticmethod
    def _direct_pattern(parts: dict) -> re.Pattern | None:
        """The split pattern, for Latin text, of a lower-casing byte-level tokenizer that keeps only its matches."""
        steps = [n["type"] for n in (parts["normalizer"] or {}).get("normalizers", [])]
        split, *rest = (parts["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if (steps == ["NFC", "Replace", "Lowercase"] and split.get("type") == "Split" and split["behavior"] == "Removed"
                and split["invert"] and [(r["type"], r["add_prefix_space"], r["use_regex"]) for r in rest] == [("ByteLevel", False, False)]):
            pattern = split["pattern"]["Regex"]
            if not re.search(r"\\p", re.sub(r"\[[^]]*\]", "", pattern)):
                return re.compile(pattern.replace(r"\p{L}", _LATIN["L"]).replace(r"\p{N}", _LATIN["N"]))
        return None

    def fragments(self, letters: str) -> list[str]:
        """Cut a pre-tokenized word at every pair of bytes found in no token."""
        if len(letters) < 2 or letters[-2:] in self.joined_last and self.joined.issuperset(map(add, letters[:-2], letters[1:-1])):
            return [letters]
        cuts = [i + 1 for i in range(len(letters) - 2) if letters[i:i + 2] not in self.joined]
        if len(letters) > 1 and letters[-2:] not in self.joined_last:
            cuts.append(len(letters) - 1)
        return [letters[a:b] for a, b in zip([0, *cuts], [*cuts, len(letters)])]

    def encode_letters(self, letters: str) -> list[int]:
        """Ids of one pre-tokenized word in byte letters, fragment by fragment."""
        *inner, last = self.fragments(letters)
        ids = [t.id for fragment in inner for t in self.inner.tokenize(fragment)]
        return ids + [t.id for t in self.last.tokenize(last)]

    def encode_run(self, run: str) -> bytes:
        """Packed ids of a run without white space, by the tokenizer's own normalizer and splitter."""
        ids: list[int] = []
        for piece in self.split_special.split(run) if self.special else [run]:
            if piece in self.special:
                ids.append(self.special[piece])
            else:
                for letters, _ in self.pre_tokenize(self.normalize(piece)):
                    ids += self.encode_letters(letters)
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        letters = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        packed = self[word] = pack(f"<{len(ids := self.encode_letters(letters))}I", *ids)
        return packed

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        separators = any(c in text for c in _SEPARATORS)
        lowered = text.lower()
        # Some Latin capitals have small forms beyond the range.
        if (self.pieces and not separators and (text.isascii() or not _BEYOND_LATIN.search(text + lowered))
                and not any(s in text for s in self.special)):
            return b"".join(map(self.__getitem__, self.pieces.findall(lowered)))
        out = []
        for run in _SPACES.split(text) if separators else text.split():
            if run not in self.runs:
                if len(self.runs) >= REMEMBERED_WORDS:
                    self.runs.clear()
                self.runs[run] = self.encode_run(run)
            out.append(self.runs[run])
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of packed ids, special tokens included."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.tokenizer.decoder is None:
            return " ".join(map(self.tokens.__getitem__, numbers))
        return self.tokenizer.decode(numbers, skip_special_tokens=False)


@functools.lru_cache(maxsize=2)
def _encoder(definition: str) -> FragmentEncoder:
    return FragmentEncoder(definition)


def read_definition(path: str | None = None) -> str:
    """A tokenizer's definition; by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode_texts(df: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``ids`` (packed little-endian 32-bit) and ``decoded``, the ids turned back into text.

    A null or empty text has no tokens. Repeated rows are encoded alike, and
    columns that already have these names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(definition)

    def make():
        encoder = _encoder(shared.value)

        def run(block: TextBlock) -> list:
            ids = [encoder.encode(t) for t in block.texts.to_pylist()]
            return [[len(i) // 4 for i in ids], ids, [encoder.decode(i) for i in ids]]

        return run

    return map_texts(df, text, FIELDS, make)
