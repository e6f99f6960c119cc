"""Personal data replaced by surrogates of the same kind.

Detected entities are e-mail addresses, phone numbers, IP addresses, card, account and social
security numbers, secrets after words such as ``token``, and names.  A name is found after a form of
address or where a known given name starts it, and then wherever the document mentions a part of it.
A secret key determines the surrogates.  They keep the format and the script; check digits stay valid;
a known given name becomes another one of its gender, and in other names vowels stay vowels, so that
they can be read, and given names keep their last letter, which often tells the gender.

Every replacement is a keyed permutation of its kind, so equal entities get equal surrogates
in all documents (coreference) and different entities never share one (distinctness).
Where a permutation leads out of its kind or back to the entity itself, it is applied
again until it doesn't.  ``collisions`` proves distinctness for a corpus.

Edge cases: null texts stay null, empty texts stay empty; repeated rows, null keys and other
columns pass through; an empty table gives an empty table.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintal.llm.common import read_table

DEFAULT_KEY = "quintal surrogate key: set your own"

#: Characters that may replace each other.
_CLASSES = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "àáâãäåæçèéêëìíîïñòóôõöøùúûüý",
            "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝ", "абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
            "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ"]
_PLACE = {x: (letters, k) for letters in _CLASSES for k, x in enumerate(letters)}
_HEX = "0123456789abcdef"

#: Vowels and consonants, which replace their own kind in names.
_VOWELS = "aeiouyàáâãäåæèéêëìíîïòóôõöøùúûüýаеиоуыэюяαεηιουω"
_NAME_CLASSES = [part for letters in _CLASSES[1:] for part in (
    "".join(x for x in letters if x.lower() in _VOWELS), "".join(x for x in letters if x.lower() not in _VOWELS))]
_NAME_PLACE = {x: (letters, k) for letters in _NAME_CLASSES for k, x in enumerate(letters)}

#: Given names by script and gender.
GIVEN_NAMES = {
    ("latin", "f"): ["Alice", "Amanda", "Ana", "Anna", "Beatriz", "Carla", "Charlotte", "Clara", "Elena", "Emily", "Emma", "Eva", "Fernanda", "Helena",
                     "Isabella", "Jennifer", "Jessica", "Julia", "Laura", "Linda", "Lucia", "Maria", "Marie", "Mary", "Nina", "Olivia", "Patricia",
                     "Sandra", "Sarah", "Sofia", "Sophie", "Susan"],
    ("latin", "m"): ["Adam", "Alexander", "Andrew", "Antonio", "Carlos", "Daniel", "David", "Felix", "George", "Henry", "Hugo", "James", "John", "Jonas",
                     "Joseph", "Karl", "Louis", "Lucas", "Luis", "Mark", "Martin", "Matthew", "Michael", "Pablo", "Paul", "Pedro", "Peter", "Richard",
                     "Robert", "Thomas", "Victor", "William"],
    ("cyrillic", "f"): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Юлия"],
    ("cyrillic", "m"): ["Антон", "Борис", "Виктор", "Иван", "Михаил", "Олег", "Павел", "Сергей"],
}
_GIVEN = {name: names for names in GIVEN_NAMES.values() for name in names}
#: Forms of address.
_ADDRESS = ["Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora", "Senhor", "Senhora", "Господин", "Госпожа"]

_ENTITY = re.compile(
    r"(?<![\w.+-])(?P<email>[\w+-][\w.+-]*@[\w-]+(?:\.[\w-]+)+)"
    r"|(?<![\w:.])(?P<ip6>(?=[0-9A-Fa-f:]*::|(?:[0-9A-Fa-f]+:){7})(?:[0-9A-Fa-f]{1,4}:|:){2,7}(?:[0-9A-Fa-f]{1,4}|:))(?![\w:])"
    r"|(?<!\w)(?P<iban>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)"
    r"|(?<![\w-])(?P<social>\d{3}-\d{2}-\d{4})(?![\w-])"
    r"|(?<![\d.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?![\d]|\.\d)"
    r"|(?<![\w+])(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,12}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}|0\d{2,4} \d{3,4} \d{3,4})(?!\w)"
    r"|(?<![\w.])(?P<number>\d(?:[ -]?\d){12,18})(?![\w])"
    r"|(?<=[=:\"' ])(?P<secret>(?=[A-Za-z_-]*\d)[A-Za-z0-9_-]{24,})(?![\w-])"
)
_CAPITALISED = r"[^\W\d_a-zà-ÿа-я][^\W\d_]+"
_NAMED = re.compile(
    rf"\b(?:(?:{'|'.join(_ADDRESS)})\b\.? (?P<name>{_CAPITALISED}(?:[ -]{_CAPITALISED}){{0,2}})"
    rf"|(?P<known>(?:{'|'.join(_GIVEN)})(?:[ -]{_CAPITALISED}){{1,2}}))\b")
_LETTERS = re.compile(r"[^\W\d_]+")
_HINT = re.compile(r"\d|@")
_SECRET_WORD = re.compile(r"(?:token|secret|key|password|passwd|pwd|bearer|auth\w*)\W{0,6}$", re.IGNORECASE)


class Surrogates:
    """Keyed replacements; one instance serves a whole Python worker."""

    def __init__(self, key: str):
        self.key = hashlib.blake2b(key.encode()).digest()

    def _noise(self, kind: str, turn: int, text: str, size: int) -> bytes:
        return hashlib.shake_128(self.key + f"{kind}|{turn}|{text}".encode()).digest(size)

    def _turned(self, kind: str, places: list, turns) -> list:
        """Halves shift each other in turn (a Feistel network), each character within its class; negative turns undo it."""
        places, half = list(places), len(places) // 2
        for turn in turns:
            moved, fixed = (range(half), range(half, len(places)))[::1 if turn % 2 else -1]
            noise = self._noise(kind, abs(turn), ",".join(str(places[k][1]) for k in fixed), 2 * len(places))
            for k in moved:
                letters, value = places[k]
                shift = int.from_bytes(noise[2 * k:2 * k + 2], "little")
                places[k] = letters, (value + (shift if turn > 0 else -shift)) % len(letters)
        return places

    def permute(self, kind: str, text: str, place: dict = _PLACE) -> str:
        """A permutation of all texts with the same class of character at each place, which moves every text.

        The text is mixed, moved on by one, and mixed back, so no text can stay what it is.
        """
        places = self._turned(kind, [place[x] for x in text], range(1, 9))
        letters, value = places[-1]
        places[-1] = letters, (value + 1) % len(letters)
        return "".join(letters[k] for letters, k in self._turned(kind, places, range(-8, 0)))

    def _other(self, kind: str, text: str, valid=lambda x: True, place: dict = _PLACE) -> str:
        """``permute`` only the characters that have a class, again and again until valid."""
        at = [k for k, x in enumerate(text) if x in place]
        if not at:
            return text
        whole = list(text)
        for _ in range(1000):
            for k, x in zip(at, self.permute(kind, "".join(whole[k] for k in at), place)):
                whole[k] = x
            if valid("".join(whole)):
                break
        return "".join(whole)

    def email(self, text: str) -> str:
        name, _, ending = text.rpartition(".")
        return f"{self._other('email', name)}.{ending}"

    def phone(self, text: str) -> str:
        """Keeps the country code."""
        start = re.match(r"\+\d{1,3}(?=[ .(-])|", text).end()
        return text[:start] + self._other("phone", text[start:])

    def ip(self, text: str) -> str:
        value = int.from_bytes(bytes(map(int, text.split("."))), "big")
        for turn in range(8):
            high, low = value >> 16, value & 0xFFFF
            value = low << 16 | high ^ int.from_bytes(self._noise("ip", turn, str(low), 2), "big")
        return ".".join(map(str, value.to_bytes(4, "big")))

    def ip6(self, text: str) -> str:
        try:
            value = int(ipaddress.IPv6Address(text))
        except ValueError:
            return text
        return str(ipaddress.IPv6Address(int(self.secret(f"{value:032x}"), 16)))

    def iban(self, text: str) -> str:
        """Keeps the country and how far the check digits are from valid ones."""
        plain = text.replace(" ", "")
        off = (int(plain[2:4]) - _account_check(plain)) % 97
        made = plain[:4] + self._other("iban", plain[4:])
        digits = iter(f"{made[:2]}{(_account_check(made) + off) % 97:02}{made[4:]}")
        return "".join(x if x == " " else next(digits) for x in text)

    def social(self, text: str) -> str:
        return self._other("social", text)

    def number(self, text: str) -> str:
        """Keeps the distance of the last digit from a valid check digit."""
        last, off = len(text) - 1, int(text[-1]) - _check_digit(text[:-1])
        body = self._other("number", text[:last])
        return body + str((_check_digit(body) + off) % 10)

    def secret(self, text: str) -> str:
        if set(text) <= set(_HEX):
            size, value = 4 * len(text), int(text, 16)
            half = size // 2
            for turn in range(8):
                high, low = value >> half, value & (1 << half) - 1
                noise = int.from_bytes(self._noise("hex", turn, f"{size}:{low}", half // 8 + 1), "big") & (1 << half) - 1
                value = low << half | high ^ noise
            return f"{value:0{len(text)}x}"
        return self._other("secret", text)

    def name(self, text: str) -> str:
        """A known given name stays in its list, also as a surname; other parts never become a known one."""
        parts = re.split("([ -])", text)
        for k in range(0, len(parts), 2):
            if parts[k] in _GIVEN:
                order = sorted(_GIVEN[parts[k]], key=lambda x: self._noise("given", 0, x, 8))
                parts[k] = order[(order.index(parts[k]) + 1) % len(order)]
            else:
                kept = -1 if len(parts[k]) > 3 else len(parts[k])
                ending = parts[k][kept:]
                parts[k] = self._other("name", parts[k][:kept], lambda x: x + ending not in _GIVEN, _NAME_PLACE) + ending
        return "".join(parts)

    def entities(self, text: str) -> Iterator[tuple[int, int, str, str]]:
        """Start, end, kind and surrogate of every entity, in order."""
        found = []
        if _HINT.search(text):
            for match in _ENTITY.finditer(text):
                kind = match.lastgroup
                if kind != "secret" or _SECRET_WORD.search(text[max(0, match.start() - 24):match.start()]):
                    found.append((match.start(), match.end(), kind, getattr(self, kind)(match[0])))
        named = {part for match in _NAMED.finditer(text) for part in re.split("[ -]", match["name"] or match["known"])}
        if named:
            found += [(start, end, "name", self.name(text[start:end])) for start, end in _mentions(text, named, found)]
        yield from sorted(found)

    def replace(self, text: str) -> tuple[str, int]:
        """The text with surrogates, and how many entities it had."""
        parts, end, count = [], 0, 0
        for start, stop, _, made in self.entities(text):
            parts += [text[end:start], made]
            end, count = stop, count + 1
        return "".join(parts) + text[end:], count


def _mentions(text: str, named: set[str], found: list[tuple]) -> list[tuple[int, int]]:
    """Start and end of every run of words in ``named`` that lies outside the entities ``found``."""
    runs, begin = [], 0
    for start, end in [*(entity[:2] for entity in found), (len(text), len(text))]:
        for word in _LETTERS.finditer(text, begin, start):
            if word[0] in named:
                if runs and runs[-1][1] == word.start() - 1 and text[word.start() - 1] in " -":
                    runs[-1] = runs[-1][0], word.end()
                else:
                    runs.append(word.span())
        begin = end
    return runs


def _check_digit(body: str) -> int:
    """The digit that makes a card number valid."""
    digits = [int(x) for x in body if x.isdigit()][::-1]
    return -sum(sum(divmod(2 * x, 10)) if k % 2 == 0 else x for k, x in enumerate(digits)) % 10


def _account_check(account: str) -> int:
    """The two check digits, at places 3 and 4, that make an international account number valid."""
    return 98 - int("".join(str(int(x, 36)) for x in account[4:] + account[:2] + "00")) % 97


@lru_cache(maxsize=2)
def surrogates(key: str) -> Surrogates:
    return Surrogates(key)


def pseudonymise(docs: DataFrame, key: str = DEFAULT_KEY, text: str = "text", count: str | None = None) -> DataFrame:
    """``docs`` with surrogates in ``text``; ``count`` names a column for the number of entities, if wanted."""
    docs = docs.drop(count) if count else docs
    at = docs.columns.index(text)
    names = docs.columns + [count] * bool(count)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = surrogates(key)
        for batch in batches:
            made = [(None, 0) if x.as_py() is None else own.replace(x.as_py()) for x in batch.column(at)]
            columns = batch.columns
            columns[at] = pa.array([x[0] for x in made], batch.schema.field(at).type)
            if count:
                columns.append(pa.array([x[1] for x in made], pa.int32()))
            yield pa.RecordBatch.from_arrays(columns, names)

    kinds = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in docs.schema) + (f", `{count}` int" if count else "")
    return docs.mapInArrow(work, kinds)


def entity_table(docs: DataFrame, key: str = DEFAULT_KEY, text: str = "text") -> DataFrame:
    """Kind, entity and surrogate of every occurrence."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = surrogates(key)
        for batch in batches:
            rows = [(kind, x[a:b], made) for x in (v.as_py() or "" for v in batch.column(0)) for a, b, kind, made in own.entities(x)]
            columns = [pa.array([row[k] for row in rows], pa.string()) for k in range(3)]
            yield pa.RecordBatch.from_arrays(columns, ["kind", "entity", "surrogate"])

    return docs.select(text).mapInArrow(work, "kind string, entity string, surrogate string")


def collisions(entities: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one entity of a kind; empty if all stay distinct."""
    return entities.distinct().groupBy("kind", "surrogate").count().where("count > 1")


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, text with surrogates, and the number of entities replaced, for every document."""
    return pseudonymise(read_table(spark, folder, "documents").select("doc_id", "text"), count="entities")
