"""Token ids of whole texts, from vocabulary files of the ``tokenizers`` library.

Most words of a corpus repeat, so texts are cut where the vocabulary's own
splitting always cuts, and the ids of each part are kept in a bounded cache.
New words of plain letters go straight to the vocabulary's merges, past the steps that would leave
them as they are. The ids are those of encoding the whole text at once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

CACHED_PARTS = 700_000  # about 140 MB in each Python worker
END_OF_DOCUMENT = b"\0\0\0\0"  # id 0 as an unsigned 32-bit integer
_MARKS = b".,;:!?*&%$#|"
_ASCII_WORD = re.compile(b" ?[A-Za-z]+")
_BLANKS = re.compile(r" \s")  # quicker to look for than what it must be part of
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def byte_letters() -> dict[int, str]:
    """The letters that stand for bytes in byte-level vocabularies: visible characters for themselves, others from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(256 + k) for k, b in enumerate(hidden)}


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    ``keeps_blanks``: whether white space belongs to the tokens, as in
    byte-level vocabularies; otherwise it only separates words, and case is ignored.
    """

    def __init__(self, path: str, keeps_blanks: bool, cached_parts: int = CACHED_PARTS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Lower-casing a part could turn it into a special token's name, so texts with the beginning of one are encoded whole.
        self.special = {x.content[:2] for x in self.tokenizer.get_added_tokens_decoder().values()}
        self.merges = self.tokenizer.model.tokenize
        self.letters = byte_letters()
        self.keeps_blanks = keeps_blanks
        self.cached_parts = cached_parts
        self.cache: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}  # what the cache held before it was full the last time

    def _parts(self, text: str) -> list[bytes]:
        if not self.keeps_blanks:
            return text.encode().lower().split()
        if _BLANKS.search(text) and re.search(r"\s \s", text):  # white space is taken in longer runs there
            return [x.encode() for x in re.split(r"(?<=\S)(?= )", text)]
        first, *rest = text.encode().split(b" ")
        return [first, *[b" " + x for x in rest]] if first else [b" " + x for x in rest]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. Names of special tokens in a text become these tokens, as the vocabulary has it."""
        special = {k for k, x in enumerate(texts) if any(name in x for name in self.special)}
        parts = [[] if k in special else self._parts(x) for k, x in enumerate(texts)]
        missing = set().union(*parts).difference(self.cache)
        if missing:
            if len(self.cache) + len(missing) > self.cached_parts // 2:
                self.cache, self.older = {}, self.cache
                missing = set().union(*parts)
            self._look_up(missing)
        ids = [b"".join(map(self.cache.__getitem__, x)) for x in parts]
        for k in special:
            ids[k] = np.array(self.tokenizer.encode(texts[k], add_special_tokens=False).ids, "<u4").tobytes()
        return ids

    def _look_up(self, parts: set[bytes]) -> None:
        """Put the parts into the cache, from the older one if it has them."""
        known, older = self.cache, self.older
        cut = {}
        for x in parts:
            if x in older:
                known[x] = older[x]
            else:
                cut[x] = _without_marks(x)
        new = {y for x in cut.values() for y in x if y not in known}
        known.update((x, older[x]) for x in new if x in older)
        known.update(self._new_ids(x for x in new if x not in older))
        known.update((x, b"".join([known[y] for y in z])) for x, z in cut.items() if len(z) > 1)

    def _new_ids(self, parts: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
        ascii_words, words, others = [], [], []
        for x in parts:
            if _ASCII_WORD.fullmatch(x):
                ascii_words.append(x)
            else:
                (words if _PLAIN_WORD.fullmatch(text := x.decode()) else others).append(text)
        spelled = b"\n".join(ascii_words).decode().replace(" ", self.letters[ord(" ")]).split("\n") if ascii_words else []
        if words:
            text = "\n".join(words if self.keeps_blanks else [x.lower() for x in words])
            spelled += text.encode().decode("latin-1").translate(self.letters).split(self.letters[ord("\n")])
        for x, word in zip([*ascii_words, *(x.encode() for x in words)], spelled, strict=True):
            yield x, array("I", [token.id for token in self.merges(word)]).tobytes()
        encoded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        yield from ((x.encode(), np.array(y.ids, "<u4").tobytes()) for x, y in zip(others, encoded, strict=True))


def _without_marks(part: bytes) -> tuple[bytes, ...]:
    """The part, with punctuation that follows its last letter or digit set apart."""
    word = part.rstrip(_MARKS)
    if word and len(word) < len(part):
        # In lower case a letter can end in a mark, which would belong to the punctuation.
        last = chr(word[-1]) if word[-1] < 0x80 else word[-4:].decode(errors="ignore")[-1].lower()[-1]
        if last.isalpha() or last in "0123456789":
            return word, part[len(word):]
    return (part,)


@lru_cache(maxsize=2)
def encoder(path: str, keeps_blanks: bool, cached_parts: int = CACHED_PARTS) -> TextEncoder:
    """One encoder for each vocabulary in a Python worker, so that later tasks find its cache filled."""
    return TextEncoder(path, keeps_blanks, cached_parts)
