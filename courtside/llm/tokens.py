"""Token ids of whole texts, with the ids of repeated words looked up.

Tokenizer files whose pre-tokenizer always breaks at a single space between
two other characters give the same ids word by word as for the whole text.
`TextEncoder` has the `tokenizers` library encode each new word once, and
texts with other white space next to a space as a whole.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Marks that may end a word.  The apostrophe is left out: it can begin a
# contraction, which takes letters with it.
CLOSING = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: itself if printable, else the next letter from 256 on."""
    letters = sorted(ByteLevel.alphabet())
    later = iter([c for c in letters if ord(c) > 255])
    return {b: chr(b) if chr(b) in letters else next(later) for b in range(256)}


BYTE_LETTERS = _byte_letters()


class _Words:
    """The ids of the words met so far, all in one pool, for words that follow `lead`."""

    ODD = 0  # the entry of words that only a whole text can settle

    def __init__(self, lead: str) -> None:
        self.lead = lead
        self.entry: dict[str, int] = {}
        self.starts, self.sizes, self.pool = array("q", [0]), array("q", [0]), array("I")

    def add(self, word: str, ids: list[int] | array) -> None:
        self.entry[word] = len(self.starts)
        self.starts.append(len(self.pool))
        self.sizes.append(len(ids))
        self.pool.extend(ids)

    def ids(self, word: str) -> array:
        start = self.starts[self.entry[word]]
        return self.pool[start:start + self.sizes[self.entry[word]]]

    def only(self, words: list[str]) -> _Words:
        """What is known of ``words``, in a pool of its own."""
        kept = _Words(self.lead)
        for word in self.entry.keys() & words:
            if self.entry[word] == self.ODD:
                kept.entry[word] = self.ODD
            else:
                kept.add(word, self.ids(word))
        return kept


class TextEncoder:
    """Encodes batches of texts with one tokenizer file, `end_id` after each text.

    Control tokens written inside a text get their own id, as the library gives
    them; with `plain_controls` they are ordinary text.
    """

    def __init__(self, tokenizer_file: str, end_id: int | None = 1,
                 most_words: int = 800_000, plain_controls: bool = False) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = plain_controls
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.controls = [] if plain_controls else [x.content for x in added if x.special]
        self.end = [] if end_id is None else [end_id]
        self.most_words = most_words
        self.lead = self._word_start()
        self.inner, self.opening = _Words(self.lead or ""), _Words("")

    def _word_start(self) -> str | None:
        """What stands before a word inside a text: a space, or nothing where spaces are dropped.

        None if the file's pre-tokenizer isn't known to break at every space.
        """
        if any(" " in control for control in self.controls):
            return None
        spec = json.loads(self.tokenizer.to_str())
        pre = spec["pre_tokenizer"] or {}
        if pre.get("type") == "ByteLevel" and pre["use_regex"] and not spec["normalizer"]:
            return None if pre["add_prefix_space"] else " "
        first = (pre.get("pretokenizers") or [{}])[0]
        drops = first.get("type") == "Split" and first["behavior"] == "Removed"
        return "" if drops and not self.tokenizer.encode(" ", add_special_tokens=False).ids else None

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str], known: _Words) -> None:
        """Encode new words.

        A word and the marks that close it are always apart.  A run of letters
        is one piece for the file's merges, so it goes to them directly;
        anything else takes the whole way.
        """
        model, normalizer, lead = self.tokenizer.model, self.tokenizer.normalizer, known.lead
        closed, others = [], []
        for word in words:
            if word in known.entry:
                continue
            if (not word or word[0].isspace() or word[-1].isspace()
                    or any(control in word for control in self.controls)):
                known.entry[word] = known.ODD
                continue
            text = normalizer.normalize_str(word) if normalizer else word
            if text.isalpha():
                letters = (lead + text).encode().decode("latin-1").translate(BYTE_LETTERS)
                known.add(word, [x.id for x in model.tokenize(letters)])
                continue
            stem = word.rstrip(CLOSING)
            # Lower-casing can put a mark of its own behind the last letter.
            if stem != word and stem[-1:].isalnum() and stem[-1:].lower()[-1].isalnum():
                closed.append((word, stem))
            else:
                others.append(word)
        for word, ids in zip(others, self._encode([lead + word for word in others])):
            known.add(word, ids)
        if closed:
            self._learn([stem for _, stem in closed], known)
            self._learn(list({word[len(stem):] for word, stem in closed}), self.opening)
            for word, stem in closed:
                known.add(word, known.ids(stem) + self.opening.ids(word[len(stem):]))

    def _entries(self, words: list[str], known: _Words) -> np.ndarray:
        found = [*map(known.entry.get, words)]
        if None in found:
            self._learn([w for w, entry in zip(words, found) if entry is None], known)
            found = [*map(known.entry.get, words)]
        return np.array(found, dtype=np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row (unsigned 32-bit) and the number of ids of each.

        A null text counts as empty.
        """
        texts = pc.fill_null(texts, "")
        if self.lead is None or not len(texts):
            ids = [x + self.end for x in self._encode(texts.to_pylist())]
            counts = np.array([len(x) for x in ids], dtype=np.int64)
            return np.fromiter((i for x in ids for i in x), np.dtype("<u4")), counts
        split = pc.split_pattern(texts, " ")
        offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
        firsts = offsets[:-1]
        coded = split.flatten().dictionary_encode()
        numbers = coded.indices.to_numpy()
        words = coded.dictionary.to_pylist()
        first_words = [words[i] for i in numbers[firsts]]
        if len(self.inner.entry) > self.most_words:
            # Most words are rare.  Those met again now are likely to come back.
            self.inner, self.opening = self.inner.only(words), self.opening.only(first_words)
        codes = self._entries(words, self.inner)[numbers]
        # A first word has no space before it.
        opening = self._entries(first_words, self.opening)
        odd = codes == _Words.ODD
        codes[firsts] = opening + len(self.inner.starts)
        odd[firsts] = opening == _Words.ODD
        whole = np.flatnonzero(np.logical_or.reduceat(odd, firsts))
        # Texts with odd words are encoded in one piece, which their first word stands for.
        extra = [self.end, *self._encode(texts.take(pa.array(whole, pa.int64())).to_pylist())]
        pools = [np.frombuffer(x, np.uint32) if len(x) else np.zeros(0, np.uint32) for x in
                 (self.inner.pool, self.opening.pool, array("I", [i for x in extra for i in x]))]
        ends = len(self.inner.starts) + len(self.opening.starts)
        for at, text in enumerate(whole.tolist()):
            codes[offsets[text]:offsets[text + 1]] = _Words.ODD
            codes[offsets[text]] = ends + 1 + at
        codes = np.insert(codes, offsets[1:], ends)
        more = np.array([len(x) for x in extra], dtype=np.int64)
        sizes = np.concatenate([self.inner.sizes, self.opening.sizes, more])
        starts = np.concatenate([
            self.inner.starts, np.array(self.opening.starts) + len(pools[0]),
            np.cumsum(more) - more + len(pools[0]) + len(pools[1])])
        taken = sizes[codes]
        before = np.cumsum(taken)
        shift = np.repeat(starts[codes] - (before - taken), taken)
        shift += np.arange(len(shift))
        last = offsets[1:] + np.arange(len(firsts))
        return np.concatenate(pools)[shift], np.diff(np.concatenate([[0], before[last]]))


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_file: str, end_id: int | None, plain_controls: bool = False,
                   most_words: int = 800_000) -> TextEncoder:
    """The encoder of this Python process, which still knows the words of the tasks before."""
    return TextEncoder(tokenizer_file, end_id, most_words, plain_controls)
