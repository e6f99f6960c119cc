"""Byte-pair encoding as a streaming transducer with bounded lookahead, and its decoder.

Merging a longer text can change only the last few tokens of what was read before.
``MergeTable.lookahead`` derives from the merge list how many symbols behind each token can
still change it, so ``Transducer`` gives out a token as soon as that many have followed it and
keeps a buffer of constant size however long the text is.  ``TextDecoder`` turns ids back into
text one at a time and holds back at most the bytes of one unfinished character.

``Codec`` reads the JSON definition of a tokenizer that splits text at white space, works on
bytes and may mark word ends, and gives the ids and the text that the ``tokenizers``
library gives for it with no special tokens added.

Edge cases: null and empty texts have no ids and decode to the empty text.  Names of special
tokens inside a text become their ids.  Repeated rows, null keys and other columns pass
through unchanged; an empty table gives an empty table.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintal.llm.common import read_table, texts
from quintal.llm.word_ids import byte_alphabet, default_tokenizer

_NEVER = 1 << 60
#: Characters of text handled at a time, and of the longest word that is remembered.
_STRETCH, _LONG_WORD = 1 << 16, 64
_GAP = regex.compile("[ \n]")
#: Unicode white space; control characters 1C to 1F are not part of it.
_WHITE = r"\t-\r \x85\xa0  -     　"


class MergeTable:
    """Merges in order of priority.  A symbol is a string; ``suffix`` closes the last one of a word."""

    def __init__(self, merges: Iterable[tuple[str, str]], suffix: str = ""):
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.suffix = suffix

    def length(self, symbol: str) -> int:
        return len(symbol.removesuffix(self.suffix)) if self.suffix else len(symbol)

    @cached_property
    def lookahead(self) -> dict[str, int]:
        """For each token, how many symbols behind it can still change it; 0 if it isn't listed.

        A merge (u, v) fails if v first joins its right neighbour by an earlier merge, which in
        turn needs that neighbour whole, and so on with ever earlier merges.  ``steal[v]`` is how
        far such a chain reaches behind v with the merges seen so far, ``whole[t]`` how far
        behind t lies what decides whether t forms at all.
        """
        steal: dict[str, int] = {}
        whole: dict[str, int] = {}
        for u, v in self.ranks:
            reach = max(steal.get(v, 0), whole.get(v, 0), whole.get(u, 0) - self.length(v))
            whole[u + v] = max(whole.get(u + v, 0), reach)
            steal[u] = max(steal.get(u, 0), self.length(v) + reach)
        return {t: max(steal.get(t, 0), whole.get(t, 0)) for t in {*steal, *whole}}

    def merge(self, symbols: list[str]) -> list[str]:
        """Join the neighbours of the best rank, leftmost first, until no merge applies."""
        symbols, rank = list(symbols), self.ranks.get
        ranks = [rank(pair, _NEVER) for pair in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) < _NEVER:
            k = ranks.index(best)
            symbols[k:k + 2] = [symbols[k] + symbols[k + 1]]
            del ranks[k]
            if k:
                ranks[k - 1] = rank((symbols[k - 1], symbols[k]), _NEVER)
            if k < len(ranks):
                ranks[k] = rank((symbols[k], symbols[k + 1]), _NEVER)
        return symbols


class Transducer:
    """Feeds on the characters of one word and gives out tokens once nothing can change them.

    The last character may close the word, which makes it another symbol, so it always waits.
    """

    def __init__(self, table: MergeTable, block: int = 32):
        self.table, self.block = table, block
        self.pending = ""

    def feed(self, characters: str) -> Iterator[str]:
        for at in range(0, len(characters), self.block):
            self.pending += characters[at:at + self.block]
            if len(self.pending) > self.block:
                yield from self._settled()

    def _settled(self) -> Iterator[str]:
        end, most, needed = 0, len(self.pending) - 1, self.table.lookahead.get
        for token in self.table.merge(list(self.pending)):
            if end + len(token) + needed(token, 0) > most:
                break
            end += len(token)
            yield token
        self.pending = self.pending[end:]

    def close(self) -> Iterator[str]:
        """The tokens left at the end of the word."""
        if self.pending:
            yield from self.table.merge([*self.pending[:-1], self.pending[-1] + self.table.suffix])
        self.pending = ""


class TextDecoder:
    """Turns ids into text as they arrive, without waiting for the end."""

    def __init__(self, pieces: dict[int, bytes], separator: bytes):
        self.pieces, self.separator = pieces, separator
        self.bytes, self.begun = codecs.getincrementaldecoder("utf-8")("replace"), False

    def feed(self, *tokens: int) -> str:
        """The text that the next tokens complete; ids that aren't in the vocabulary are skipped."""
        found = [self.pieces[token] for token in tokens if token in self.pieces]
        lead = self.separator if self.begun and found else b""
        self.begun = self.begun or bool(found)
        return self.bytes.decode(lead + self.separator.join(found))

    def close(self) -> str:
        return self.bytes.decode(b"", True)


class Codec:
    """Encoder and decoder for one tokenizer definition; remembers the words it has met."""

    def __init__(self, path: str, most_words: int = 600_000):
        with open(path, encoding="utf-8") as file:
            made = json.load(file)
        model, self.letters = made["model"], byte_alphabet()
        self.vocabulary = model["vocab"]
        self.table = MergeTable(map(tuple, model["merges"]), model["end_of_word_suffix"] or "")
        self.special = {x["content"]: x["id"] for x in made["added_tokens"]}
        self.named = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        split = next(x for x in made["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        self.parts = regex.compile(split["pattern"]["Regex"].replace(r"[^\s", f"[^{_WHITE}"))
        names = {i: s for s, i in [*self.vocabulary.items(), *self.special.items()]}
        if made["decoder"]:  # byte-level: each letter stands for a byte
            to_byte = {letter: byte for byte, letter in self.letters.items()}
            special = set(self.special.values())
            self.pieces = {i: s.encode() if i in special else bytes(to_byte[x] for x in s) for i, s in names.items()}
            self.separator = b""
        else:
            self.pieces, self.separator = {i: s.encode() for i, s in names.items()}, b" "
        self.known: dict[str, tuple[int, bytes, bytes]] = {}
        self.known_parts: dict[str, tuple[int, bytes, bytes]] = {}
        self.most_words = most_words

    def _parts(self, word: str) -> Iterator[str]:
        """The stretches of a word that are merged on their own, special tokens among them."""
        if word.isascii() and word.isprintable() and word[:-1].isalpha():  # letters, and at most one mark behind them
            word = word.lower()
            yield from (word,) if word.isalpha() else (word[:-1], word[-1])
            return
        begin = 0
        for match in [*self.named.finditer(word), None] if "<" in word else [None]:
            plain = word[begin:match.start() if match else len(word)]
            if not plain.isascii():  # sigma has one lower-case form here, also at the end of a word
                plain = unicodedata.normalize("NFC", plain).replace("Σ", "σ")
            yield from (found[0] for found in self.parts.finditer(plain.lower()))
            if match:
                yield match[0]
                begin = match.end()

    def _tokens(self, part: str) -> Iterator[int]:
        if part in self.special:
            yield self.special[part]
            return
        spelled = part if part.isascii() and part.isprintable() else part.encode().decode("latin-1").translate(self.letters)
        stream = Transducer(self.table)
        for token in chain(stream.feed(spelled), stream.close()):
            yield self.vocabulary[token]

    def encode(self, text: str) -> Iterator[int]:
        for word in text.replace("\n", " ").split(" "):
            for part in self._parts(word):
                yield from self._tokens(part)

    def decode(self, ids: Iterable[int]) -> str:
        decoder = TextDecoder(self.pieces, self.separator)
        return decoder.feed(*ids) + decoder.close()

    def _remember(self, known: dict, text: str, made: tuple) -> tuple:
        if len(known) >= self.most_words:
            known.clear()
        known[text] = made
        return made

    def _part(self, part: str) -> tuple[int, bytes, bytes]:
        ids = list(self._tokens(part))
        return self._remember(self.known_parts, part, self._written(ids, self.separator + self.decode(ids).encode()))

    def _written(self, ids: list[int], decoded: bytes) -> tuple[int, bytes, bytes]:
        return len(ids), b"".join([b" %d" % i for i in ids]), decoded

    def _word(self, word: str) -> tuple[int, bytes, bytes]:
        known = self.known_parts.get
        parts = [known(part) or self._part(part) for part in self._parts(word)]
        made = parts[0] if len(parts) == 1 else (sum(x[0] for x in parts), b"".join(x[1] for x in parts), b"".join(x[2] for x in parts))
        return self._remember(self.known, word, made)

    def _long_word(self, word: str) -> Iterator[tuple[int, bytes, bytes]]:
        """A word too long to remember, token by token."""
        for part in self._parts(word):
            decoder, lead = TextDecoder(self.pieces, self.separator), self.separator
            for token in self._tokens(part):
                yield self._written([token], lead + decoder.feed(token).encode())
                lead = b""
            yield 0, b"", decoder.close().encode()

    def _stream(self, text: str) -> Iterator[tuple[int, bytes, bytes]]:
        """How many ids, the ids as decimal text and the text they decode to, for a stretch of words at a time."""
        known, begin = self.known.get, 0
        while begin < len(text):
            gap = _GAP.search(text, begin + _STRETCH)
            end = gap.start() if gap else len(text)
            words = text[begin:end].replace("\n", " ").split(" ")
            begin = end + 1
            made = [known(word) or self._word(word) if len(word) <= _LONG_WORD else None for word in words]
            if None in made:
                for word, one in zip(words, made):
                    yield from [one] if one else self._long_word(word)
            else:
                yield sum([w[0] for w in made]), b"".join([w[1] for w in made]), b"".join([w[2] for w in made])

    def round_trip(self, text: str) -> tuple[int, str, str]:
        """How many ids, and the SHA-256 of the ids as decimal text and of the UTF-8 text they decode to.

        Both digests are fed as tokens appear, so memory doesn't grow with the text.
        """
        count, sums, skip = 0, (hashlib.sha256(), hashlib.sha256()), [1, len(self.separator)]
        for n, *made in self._stream(text):
            count += n
            for k, piece in enumerate(made):
                if piece:
                    sums[k].update(piece[skip[k]:])
                    skip[k] = 0
        return count, sums[0].hexdigest(), sums[1].hexdigest()


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """One codec for each Python worker and tokenizer file."""
    return Codec(path)


def encode_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and the ids (array of int) of every document."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.array((list(codec(tokenizer).encode(x)) for x in texts(batch, "text")), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["key", "ids"])

    return _mapped(docs, encode, "ids array<int>", key, text)


def decode_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The key and the text of every document of ids; null ids give the empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array((codec(tokenizer).decode(x.as_py() or ()) for x in batch.column(1)), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), made], ["key", "text"])

    return _mapped(docs, decode, "text string", key, ids)


def round_trip_digests(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every document and return the counts and digests of both results."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trips = [codec(tokenizer).round_trip(x) for x in texts(batch, "text")]
            kinds = pa.int64(), pa.string(), pa.string()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([x[k] for x in trips], kind) for k, kind in enumerate(kinds))],
                ["key", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _mapped(docs, digest, "n_tokens long, ids_sha256 string, decoded_sha256 string", key, text)


def _mapped(docs: DataFrame, work, columns: str, key: str, value: str) -> DataFrame:
    rows = docs.select(F.col(key).alias("key"), F.col(value).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(work, f"key {kind}, {columns}").withColumnRenamed("key", key)


def document_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ids and of the decoded text of every document."""
    return round_trip_digests(read_table(spark, folder, "documents"), default_tokenizer())
