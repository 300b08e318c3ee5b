"""Personal data replaced by keyed surrogates of the same type and format.

Each entity (mail address, phone, card or identity number, network address, person's name) is replaced by another one
that looks alike: digits stay digits, card numbers keep a valid or invalid check digit, names keep gender and
script. The replacement follows from a secret key and the entity alone, so mentions of one entity agree in
all documents. Each word of a name is replaced by itself, so a person who is later called by the family name alone is still the
same one. Afterwards all pairs of entity and surrogate are compared: if two entities got one surrogate, or a
surrogate is somebody's real data, the entity draws again, in every document that has it.
"""

from __future__ import annotations

import hashlib
import hmac
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from windlog.llm.staging import documents_of, staged

KEY_SETTING = "spark.windlog.surrogates.key"

#: Common given names by gender and script; a surrogate comes from the same list.
GIVEN_NAMES: dict[str, tuple[str, ...]] = {
    "female latin": ("Anna", "Maria", "Emma", "Sophie", "Laura", "Julia", "Claire", "Elena", "Carmen", "Lucia", "Alice", "Sarah", "Mary", "Linda",
                     "Susan", "Karen", "Nancy", "Emily", "Olivia", "Isabel", "Monika", "Sabine", "Petra", "Chloé", "Camille", "Margaux",
                     "Elizabeth", "Patricia", "Jennifer", "Barbara", "Jessica", "Margaret", "Lisa", "Sandra", "Ashley", "Emilia", "Charlotte",
                     "Hannah", "Katharina", "Ursula", "Nathalie", "Isabelle", "Giulia", "Francesca", "Chiara", "Ana", "Sofia", "Pilar",
                     "Ingrid", "Astrid", "Agnieszka", "Fatima", "Aisha", "Leila", "Priya", "Anjali", "Deepika", "Yuki", "Sakura"),
    "male latin": ("John", "James", "Robert", "Michael", "David", "Thomas", "Daniel", "Peter", "Paul", "Hans", "Jürgen", "Klaus", "Stefan", "Pierre",
                   "Jean", "Louis", "Antoine", "Carlos", "Miguel", "Javier", "Pablo", "José", "William", "George", "Henry", "Oliver",
                   "Richard", "Joseph", "Charles", "Christopher", "Matthew", "Anthony", "Andrew", "Steven", "Kevin", "Brian", "Edward",
                   "Wolfgang", "Matthias", "Andreas", "François", "Philippe", "Nicolas", "Giovanni", "Marco", "Luca", "Juan", "Luis",
                   "Lars", "Erik", "Piotr", "Mohammed", "Ahmed", "Omar", "Rahul", "Arjun", "Vikram", "Hiroshi", "Kenji"),
    "female cyrillic": ("Анна", "Мария", "Елена", "Ольга", "Наталья", "Татьяна", "Ирина", "Светлана"),
    "male cyrillic": ("Иван", "Сергей", "Алексей", "Дмитрий", "Андрей", "Михаил", "Николай", "Владимир"),
    "female greek": ("Μαρία", "Ελένη", "Αικατερίνη", "Βασιλική", "Σοφία", "Αγγελική"),
    "male greek": ("Γιώργος", "Δημήτρης", "Νίκος", "Κώστας", "Γιάννης", "Παναγιώτης"),
}
#: Titles after which a name follows, also one that is in no list.
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Herrn", "Frau", "Monsieur", "Madame", "Mme", "Mlle", "Señor", "Señora", "Sr", "Sra",
          "Signor", "Signora", "Господин", "Госпожа", "Κύριος", "Κυρία")
#: Small words inside family names.
PARTICLES = ("von", "van", "der", "den", "de", "del", "della", "di", "da", "dos", "la", "le", "zu", "bin", "al", "el", "ter")
#: Syllables that family names are made of, by script.
SYLLABLES: dict[str, tuple[str, ...]] = {
    "latin": ("ba", "del", "fer", "gan", "hol", "jan", "kel", "lin", "mar", "nor", "pet", "ros", "sel", "tan", "vel", "win"),
    "cyrillic": ("ба", "вол", "гор", "дан", "ев", "зор", "кал", "лев", "мир", "нов", "пет", "рос", "сол", "тар", "фед", "чер"),
    "greek": ("βα", "γιαν", "δημ", "ζαρ", "καλ", "λαμ", "μαν", "νικ", "παπ", "ρου", "σαρ", "τσι", "φιλ", "χατ", "ψαρ", "λιν"),
}
_LIST_OF = {name: kind for kind, names in GIVEN_NAMES.items() for name in names}
_CAPITAL = "[A-ZÀ-ÖØ-ÞĆČĎĐĘĚĞİŁŃŇŐŒŘŚŞŠŤŮŰŹŻŽΆΈ-ΏΑ-ΫЁА-Я]"
_GIVEN = f"(?:{'|'.join(_LIST_OF)})"
_FAMILY = rf"(?:[OD]['’])?{_CAPITAL}[^\W\d_]+(?:-{_CAPITAL}[^\W\d_]+)*"
#: A title or given names, then initials, particles and one or two family names.
NAME = re.compile(rf"\b(?={_CAPITAL})(?:(?P<title>(?:{'|'.join(TITLES)})\.? )|{_GIVEN}(?:[ -]{_GIVEN}\b)* )"
                  rf"(?:{_CAPITAL}\. ?)*(?:(?:{'|'.join(PARTICLES)}) )*{_FAMILY}(?: {_FAMILY})?")
NAME_WORD = re.compile(rf"(?<![^\W_]){_CAPITAL}[^\W\d_]+")

#: Entities in the order in which they win where two overlap.
PATTERNS: dict[str, re.Pattern[str]] = {
    "mail": re.compile(r"[\w.+-]{1,64}@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"),
    "ip": re.compile(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"),
    "card": re.compile(r"(?<![\d+])\d(?:[ -]?\d){12,18}(?!\d)"),
    "identity": re.compile(r"(?<![\w+-])\d{3}([ -])\d{2}\1\d{4}(?![\w-])"),
    # Numbers in two large groups, without separators, or in any groups; the last must not begin with a date.
    "phone": re.compile(r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\)|\d{2,5})[ .-]\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<![\w+])\+\d{9,14}(?!\d)"
                        r"|(?<![\w+])(?<!\d[ .:/-])(?!(?:19|20)\d\d[ .-]\d\d[ .-]\d\d(?!\d)|\d\d?[ .-]\d\d?[ .-](?:19|20)\d\d(?!\d))"
                        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{1,5}\)|\d{1,5})(?:[ .-]\d{1,8}){2,6}(?![.:]?\d)"),
}
#: Digits of a phone number, with country and area.
PHONE_DIGITS = range(8, 17)
_NUMBER = re.compile(r"\d[\d ().-]{5,}\d")
#: What a text needs to have for a pattern to match, since most texts have none of it and this is found faster.
NEEDS: dict[str, re.Pattern[str]] = {
    "mail": re.compile("@"), "ip": _NUMBER, "card": _NUMBER, "identity": _NUMBER, "phone": _NUMBER,
}


class Mention(NamedTuple):
    """A place in a text with a surrogate, and what stood there. ``entity`` and ``became`` are what mentions of one entity share."""

    kind: str
    start: int
    end: int
    original: str
    entity: str
    became: str


def _stream(key: bytes, *parts: object) -> Iterator[int]:
    """Endless bytes that follow from the key and the parts."""
    block = 0
    while True:
        yield from hmac.new(key, "\x1f".join(map(str, (*parts, block))).encode(), hashlib.sha256).digest()
        block += 1


def _drawn(key: bytes, below: int, *parts: object) -> int:
    stream = _stream(key, *parts)
    return int.from_bytes(bytes(next(stream) for _ in range(16)), "big") % below


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def _fill(form: str, digits: str) -> str:
    """The form with its digits replaced in turn."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in form)


def _like(stream: Iterator[int], text: str) -> str:
    """Random characters of the same classes: small letters, capitals, digits; others stay."""
    def one(c: str) -> str:
        if c.isdigit():
            return str(next(stream) % 10)
        if c.isalpha():
            return chr((65 if c.isupper() else 97) + next(stream) % 26)
        return c
    return "".join(map(one, text))


def _identity(kind: str, text: str) -> str:
    """What all mentions of one entity have in common, however they are written."""
    if kind in ("card", "identity", "phone"):
        return re.sub(r"\D", "", text)
    return text.casefold() if kind in ("mail", "family") else text


@lru_cache(maxsize=4)
def _given_names(key: bytes) -> dict[str, str]:
    """The given name that takes the place of each: the next one of its list, in an order that follows from the key."""
    orders = [sorted(names, key=lambda name: hmac.new(key, name.encode(), hashlib.sha256).digest()) for names in GIVEN_NAMES.values()]
    return {name: after for order in orders for name, after in zip(order, [*order[1:], order[0]], strict=True)}


def replacement(key: bytes, kind: str, text: str, attempt: int) -> str:
    """The surrogate of an entity, in the format of this mention."""
    entity = _identity(kind, text)
    if kind == "mail":
        user, _, domain = text.partition("@")
        stream = _stream(key, kind, entity, attempt)
        capitals = text.isupper()
        local = _like(stream, user.casefold()) + _like(stream, "a" * max(2, 12 - len(user)))
        host = _like(_stream(key, "domain", domain.casefold()), "aaaaaaaa") + ".example"
        return f"{local}@{host}".upper() if capitals else f"{local}@{host}"
    if kind == "ip":
        number = _drawn(key, 1 << 32, kind, entity, attempt)
        return ".".join(str(number >> shift & 255) for shift in (24, 16, 8, 0))
    if kind == "card":
        body = str(_drawn(key, 10 ** (len(entity) - 1), kind, entity, attempt)).zfill(len(entity) - 1)
        check = next(d for d in "0123456789" if _luhn(body + d))
        return _fill(text, body + (check if _luhn(entity) else str((int(check) + 1 + int(body[0]) % 9) % 10)))
    if kind in ("identity", "phone"):
        country = re.match(r"\+(\d{1,3})[ .-]", text)
        kept = country[1] if country else ""
        free = len(entity) - len(kept)
        return _fill(text, kept + str(_drawn(key, 10**free, kind, entity, attempt)).zfill(free))
    if kind == "given":
        return _given_names(key)[text]
    stream = _stream(key, kind, entity, attempt)
    syllables = SYLLABLES["cyrillic" if "Ѐ" <= text[0] <= "ӿ" else "greek" if "Ͱ" <= text[0] <= "Ͽ" else "latin"]
    new = "".join(syllables[next(stream) % len(syllables)] for _ in range(4))
    return new.upper() if text.isupper() else new.capitalize()


def _find_names(text: str) -> Iterator[tuple[str, int, int]]:
    """Each word of a name as a given or family name, and the first family name of each person wherever else it stands."""
    found, families = {}, set()
    for m in NAME.finditer(text):
        words = list(NAME_WORD.finditer(text, m.end("title") if m["title"] else m.start(), m.end()))
        found |= {w.span(): "given" if w[0] in _LIST_OF else "family" for w in words}
        families |= {w[0] for w in [w for w in words if w[0] not in _LIST_OF][:1]}
    if families:
        found |= {w.span(): "family" for w in NAME_WORD.finditer(text) if w[0] in families}
    return ((kind, *span) for span, kind in sorted(found.items()))


def _find_numbers(kind: str, text: str) -> Iterator[tuple[str, int, int]]:
    if NEEDS[kind].search(text):
        for m in PATTERNS[kind].finditer(text):
            if kind != "phone" or sum(map(str.isdigit, m[0])) in PHONE_DIGITS:
                yield kind, *m.span()


def find_entities(text: str) -> list[tuple[str, int, int]]:
    """Entities as (kind, start, end) in order, without overlaps."""
    found: list[tuple[str, int, int]] = []
    for finds in (*(_find_numbers(kind, text) for kind in PATTERNS), _find_names(text)):
        free, k = [], 0
        for find in finds:  # both lists are in order, so one pass over them is enough
            while k < len(found) and found[k][2] <= find[1]:
                k += 1
            if k == len(found) or find[2] <= found[k][1]:
                free.append(find)
        found = sorted(found + free, key=lambda x: x[1])
    return found


_MENTIONS = "array<struct<kind: string, start: long, end: long, original: string, entity: string, became: string>>"


def _replacer(key: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replaces what is found in a text or, where its ``mentions`` are known, draws for them again."""
    mentions = pa.list_(pa.struct([(f, pa.int64() if f in ("start", "end") else pa.string()) for f in Mention._fields]))

    def replaced(text: str, known: list[dict] | None, again: list[dict] | None) -> tuple[str, list[Mention]]:
        attempts = {(a["kind"], a["entity"]): a["attempt"] for a in again or ()}
        spots = [(kind, s, e, text[s:e]) for kind, s, e in find_entities(text)] if known is None else [
            (m["kind"], m["start"], m["end"], m["original"]) for m in known]
        out, at, size, own = [], 0, 0, []
        for kind, start, end, original in spots:
            entity = _identity(kind, original)
            # Only those that are to draw again change in a text that is done.
            stays = known is not None and (kind, entity) not in attempts
            new = text[start:end] if stays else replacement(key, kind, original, attempts.get((kind, entity), 0))
            out += [text[at:start], new]
            size += start - at + len(new)
            at = end
            if kind != "given":  # given names swap places in their list, so no two can become one
                own.append(Mention(kind, size - len(new), size, original, entity, _identity(kind, new)))
        return "".join([*out, text[at:]]), own

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(None, []) if text is None else replaced(text, *rest) for text, *rest in zip(
                *(batch.column(name).to_pylist() for name in ("text", "mentions", "again")), strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), batch.column("doc_id"), pa.array([text for text, _ in rows], pa.string()),
                pa.array([len({(m.kind, m.entity) for m in own}) for _, own in rows], pa.int32()),
                pa.array([[m._asdict() for m in own] for _, own in rows], mentions)], ["row", "doc_id", "text", "n_entities", "mentions"])
    return replace


def surrogate_texts(documents: DataFrame, key: bytes) -> DataFrame:
    """Texts with surrogates in place of personal data: doc_id, text, n_entities (distinct ones in the text).

    Reads ``doc_id`` and ``text``; other columns are ignored. Different entities of a kind get different
    surrogates, none of which is an entity of the input, and one entity has the same surrogate everywhere. A null text
    stays null. Each input row gives one row, repeated ones too; an empty table gives none.
    """
    kind = dict(documents.dtypes)["doc_id"]
    schema = f"row long, doc_id {kind}, text string, n_entities int, mentions {_MENTIONS}"
    none = F.lit(None).cast("array<struct<kind: string, entity: string, attempt: int>>").alias("again")
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string").alias("text"),
                             F.lit(None).cast(_MENTIONS).alias("mentions"), none)
    done = staged(texts.mapInArrow(_replacer(key), schema), "surrogates")
    attempts = None
    while True:
        pairs = done.select("row", F.explode("mentions").alias("m")).select("row", "m.kind", "m.entity", "m.became")
        known = pairs.select("kind", "entity", "became").distinct()
        shared = known.groupBy("kind", "became").agg(F.count("*").alias("n"), F.min("entity").alias("first"))
        real = known.select(F.col("kind").alias("real_kind"), F.col("entity").alias("real")).distinct()
        clashes = known.join(shared.withColumnsRenamed({"kind": "of", "became": "by"}), (F.col("kind") == F.col("of")) & (F.col("became") == F.col("by"))) \
            .join(real, (F.col("kind") == F.col("real_kind")) & (F.col("became") == F.col("real")), "left") \
            .where("real IS NOT NULL OR (n > 1 AND entity <> first)").select("kind", "entity", F.lit(1).alias("attempt"))
        clashes = staged(clashes, "clashes")
        if clashes.isEmpty():
            return done.select("doc_id", "text", "n_entities")
        attempts = clashes if attempts is None else staged(
            attempts.unionByName(clashes).groupBy("kind", "entity").agg(F.sum("attempt").cast("int").alias("attempt")), "attempts")
        named = attempts.withColumnsRenamed({"kind": "of", "entity": "who"})
        again = pairs.join(named, (F.col("kind") == F.col("of")) & (F.col("entity") == F.col("who"))).select(
            F.col("row").alias("redo"), F.struct("kind", "entity", "attempt").alias("entity")).distinct().groupBy("redo").agg(
                F.collect_list("entity").alias("again"))
        # Only texts with such an entity change, at the places noted for it; the input isn't read again.
        redone = done.join(again, F.col("row") == F.col("redo")).drop("redo").mapInArrow(_replacer(key), schema)
        kept = done.join(again.select("redo"), F.col("row") == F.col("redo"), "left_anti")
        done = staged(kept.unionByName(redone), "surrogates")


def private_documents(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """All documents with surrogates for personal data.

    The key comes from a setting. Without one, a random key is drawn for this call alone: nobody can work the surrogates out, but
    the next call gives others.
    """
    key = key or spark.conf.get(KEY_SETTING, "").encode() or os.urandom(32)
    return surrogate_texts(documents_of(spark, tables_dir), key)
