"""Byte-pair encoding by speculation and verification, and decoding.

Each distinct word is first cut greedily into the longest known tokens. That
guess is the exact encoding if and only if every two neighbouring tokens would
also come out when their bytes alone are merged. This is tested for all pairs of
a batch at once: both tokens are taken apart again, latest merge first, and the
pair fails if a merge across their border would have come earlier. Only words
with a failing pair go through the merges one by one.
"""

from __future__ import annotations

import functools
import heapq
import json
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType

from crashlens.llm.words import chunks

#: The split pattern of byte-level BPE vocabularies. White space is Unicode's own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""

#: Distinct words remembered by one task.
CACHED_WORDS = 400_000
#: Bytes from which a word is merged on its own.
LONG_WORD = 64


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones are themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """A byte-level BPE vocabulary with tokens numbered in the order of their merges.

    ``ids`` maps those numbers to the vocabulary's own; bytes are numbers 0 to 255.
    """

    def __init__(self, description: str):
        model = json.loads(description)
        options, letters = model["model"], _byte_letters()
        if (model.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or options["type"] != "BPE" or model.get("normalizer"):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in model["added_tokens"]):
            raise ValueError("added tokens that take in text around them are not supported")
        vocab = options["vocab"]
        written = {b: c for c, b in letters.items()}
        self.tokens = [bytes([b]) for b in range(256)]
        self.number = {token: n for n, token in enumerate(self.tokens)}
        ids = [vocab[written[b]] for b in range(256)]
        left, right = list(range(256)), list(range(256))
        for merge in options["merges"]:
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            x, y = (bytes(letters[c] for c in part) for part in (a, b))
            if x + y in self.number:
                raise ValueError("two merges make the same token")
            self.number[x + y] = len(self.tokens)
            self.tokens.append(x + y)
            ids.append(vocab[a + b])
            left.append(self.number[x])
            right.append(self.number[y])
        self.ids, self.left, self.right = (np.array(x, np.int64) for x in (ids, left, right))
        keys = self.left[256:] << 32 | self.right[256:]
        order = np.argsort(keys)
        self.pair_keys, self.pair_numbers = keys[order], order + 256
        self.merged = dict(zip(keys.tolist(), range(256, len(self.tokens)), strict=True))
        self.longest = max(map(len, self.tokens))
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.bytes_of = {int(i): t for i, t in zip(ids, self.tokens, strict=True)}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}

    def greedy(self, word: bytes) -> list[int]:
        """Longest known tokens from the left."""
        out, at, n = [], 0, len(word)
        while at < n:
            end = min(n, at + self.longest)
            while (token := self.number.get(word[at:end])) is None:
                end -= 1
            out.append(token)
            at = end
        return out

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the bytes of each pair gives back the two tokens."""
        good = np.ones(len(a), bool)
        at = np.arange(len(a))
        limit = np.full(len(a), np.iinfo(np.int64).max)
        while len(at):
            key = a << 32 | b
            place = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            crosses = (self.pair_keys[place] == key) & (self.pair_numbers[place] < limit)
            good[at[crosses]] = False
            # a merge of equal rank further left comes first, so a tie goes against the right token
            left_later = a > b
            limit = np.where(left_later, a, b + 1)
            on = ~crosses & (np.maximum(a, b) > 255)
            a, b = np.where(left_later, self.right[a], a), np.where(left_later, b, self.left[b])
            at, a, b, limit = at[on], a[on], b[on], limit[on]
        return good

    def exact(self, word: bytes) -> list[int]:
        """The encoding by its definition: the earliest merge first, leftmost first."""
        parts, n = list(word), len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(m, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if (m := self.merged.get(a << 32 | b))]
        heapq.heapify(heap)
        while heap:
            merge, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = merge, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < n and (m := self.merged.get(parts[x] << 32 | parts[y])):
                    heapq.heappush(heap, (m, x, parts[x], parts[y]))
        return [t for t in parts if t >= 0]

    def exact_together(self, words: list[bytes]) -> list[list[int]]:
        """``exact`` for many short words, whose next merges are done at once."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        parts, owner = np.frombuffer(b"".join(words), np.uint8).astype(np.int64), np.repeat(np.arange(len(words)), size)
        done = [(owner[:0], parts[:0])]
        none = np.int64(1) << 40
        while len(parts) > 1:
            key = parts[:-1] << 32 | parts[1:]
            place = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            merge = np.where((self.pair_keys[place] == key) & (owner[:-1] == owner[1:]), self.pair_numbers[place], none)
            merge = np.append(merge, none)
            begin = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            length = np.diff(np.append(begin, len(parts)))
            least = np.repeat(np.minimum.reduceat(merge, begin), length)
            final = least == none
            done.append((owner[final], parts[final]))
            chosen = (merge == least) & ~final
            # of pairs that overlap, every other one is merged, from the left
            at = np.arange(len(parts))
            run = np.maximum.accumulate(np.where(chosen & ~np.append(False, chosen[:-1]), at, 0))
            chosen &= (at - run) % 2 == 0
            keep = ~final & ~np.append(False, chosen[:-1])
            parts, owner = np.where(chosen, merge, parts)[keep], owner[keep]
        done.append((owner, parts))
        owner, parts = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(owner, kind="stable")
        flat, bounds = parts[order].tolist(), np.searchsorted(owner[order], np.arange(len(words) + 1)).tolist()
        return [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Token numbers of each word: guessed, verified together, repaired where needed."""
        guesses = [self.greedy(w) for w in words]
        size = np.fromiter(map(len, guesses), np.int64, len(guesses))
        flat = np.fromiter((t for g in guesses for t in g), np.int64, int(size.sum()))
        owner = np.repeat(np.arange(len(words)), size)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, where = np.unique(flat[inner] << 32 | flat[inner + 1], return_inverse=True)
        good = self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)
        failed = np.unique(owner[inner[~good[where]]]).tolist()
        short = [w for w in failed if len(words[w]) <= LONG_WORD]
        for word, tokens in zip(short, self.exact_together([words[w] for w in short]), strict=True):
            guesses[word] = tokens
        for word in failed:
            if len(words[word]) > LONG_WORD:
                guesses[word] = self.exact(words[word])
        return guesses


class Encoder:
    """Encodes texts and remembers the words it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pattern = regex.compile(PATTERN)
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self._forget()

    def _forget(self):
        self.places: dict[str, int] = {}
        self.flat, self.begin = array("i"), array("q", [0])
        for token, number in self.vocabulary.special.items():
            # a name that no word can have, as the pattern never yields an empty word
            self.places["\0" + token + "\0 "] = len(self.places)
            self.flat.append(number)
            self.begin.append(len(self.flat))

    def _words(self, text: str) -> list[str]:
        if self.special is None or not self.special.search(text):
            return self.pattern.findall(text)
        out = []
        for i, part in enumerate(self.special.split(text)):
            out += ["\0" + part + "\0 "] if i % 2 else self.pattern.findall(part)
        return out

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, joined, and where each text's begin."""
        if len(self.places) > CACHED_WORDS:
            self._forget()
        words = [self._words(t) if t else [] for t in texts]
        new = list({w for own in words for w in own if w not in self.places})
        for word, tokens in zip(new, self.vocabulary.encode_words([w.encode() for w in new]), strict=True):
            self.places[word] = len(self.places)
            self.flat.extend(self.vocabulary.ids[tokens].tolist())
            self.begin.append(len(self.flat))
        count = np.fromiter(map(len, words), np.int64, len(words))
        place = np.fromiter((self.places[w] for own in words for w in own), np.int64, int(count.sum()))
        flat, begin = np.array(self.flat, np.int32), np.array(self.begin, np.int64)
        size = begin[place + 1] - begin[place]
        stop = np.cumsum(size)
        ids = flat[np.arange(int(size.sum())) + np.repeat(begin[place] - (stop - size), size)]
        return ids, np.concatenate([[0], stop])[np.concatenate([[0], np.cumsum(count)])]


@functools.lru_cache(maxsize=2)
def _encoder(description: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs in turn."""
    return Encoder(Vocabulary(description))


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text", output: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text.

    ``vocabulary`` is the path, on the driver, of a byte-level BPE description in
    JSON. Special tokens written out in a text become their ids; none are added.
    Null and empty texts have no tokens. Rows are encoded one by one: repeated
    rows get equal results and an empty table gives an empty table. A column
    named ``output`` is replaced.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    names = [c for c in docs.columns if c != output]
    schema = docs.select(*names).schema.add(output, ArrayType(IntegerType()))

    def encode(batches):
        encoder = _encoder(shared.value)
        for batch in batches:
            for part in chunks(batch, text_col):
                ids, first = encoder.encode(part.column(text_col).to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), lists], names=[*names, output])

    return docs.mapInArrow(encode, schema)


def decode_ids(df: DataFrame, vocabulary: str, ids_col: str = "token_ids", output: str = "decoded_text") -> DataFrame:
    """``df`` with the text that each list of token ids stands for.

    Bytes that are not UTF-8 become U+FFFD. A null or empty list is an empty
    text; null and unknown ids stand for nothing. A column named ``output`` is
    replaced.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = df.sparkSession.sparkContext.broadcast(file.read())
    names = [c for c in df.columns if c != output]

    def decode(batches):
        known = _encoder(shared.value).vocabulary.bytes_of
        size = max(known) + 2
        tokens = [known.get(i, b"") for i in range(size)]
        length = np.fromiter(map(len, tokens), np.int64, size)
        begin, data = np.cumsum(length) - length, np.frombuffer(b"".join(tokens), np.uint8)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                lists = part.column(ids_col)
                ids = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
                ids = np.where((ids < 0) | (ids >= size), size - 1, ids)
                stop = np.cumsum(length[ids])
                raw = data[np.arange(int(stop[-1]) if len(stop) else 0) + np.repeat(begin[ids] - stop + length[ids], length[ids])]
                count = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
                bounds = np.concatenate([[0], stop])[np.concatenate([[0], np.cumsum(count)])]
                texts = [raw[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                columns = [*(part.column(c) for c in names), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, output])

    return df.mapInArrow(decode, df.select(*names).schema.add(output, StringType()))
