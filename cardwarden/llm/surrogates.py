"""Replace personal data by surrogates of the same type and format.

A surrogate is a keyed rearrangement of the entity itself: digits stay digits, vowels stay vowels,
capitals stay capitals and each script stays what it is. The rearrangement can be undone with the
key, so two different entities of a type never get the same surrogate, and one entity gets the same
one in every document. Names are rearranged word by word and numbers by their digits alone, so short
forms of a name and other spellings of a number stay linked. Everything is built from Spark's own
functions.

A name is found after a title, and then wherever the document mentions one of its words with a capital.
Names that never follow a title, and inflected forms of names, are not found.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: Titles that come before a name. The title and the name's last letter stay, and with them its gender.
_TITLES = ("Mr", "Mrs", "Ms", "Dr", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora",
           "господин", "госпожа")
#: Words that come before a secret, in any case.
_SECRETS = ("password", "passwd", "token", "secret", "api_key")
ENTITIES = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": rf"(?<=[=:\"'][ ]?)(?<=(?i:{'|'.join(_SECRETS)})[ ]{{0,2}}[=:][ ]{{0,2}}[\"']?)[A-Za-z0-9_-]{{8,}}",
    "ip": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\d]|\.\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\d)"
             r"|(?<![\w(])\(?\d{3}\)?[ .-]\d{3}[.-]\d{4}(?!\d)",
    "number": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])",  # cards and accounts
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "name": rf"(?=\p{{Lu}})(?<=(?<!\p{{L}})(?:{'|'.join(_TITLES)})\.?[ ])\p{{Lu}}\p{{L}}+(?:[ -]\p{{Lu}}\p{{L}}+){{0,2}}",
}
PATTERN = "|".join(ENTITIES.values())
#: Country codes have no common length, but none begins with another one.
_COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: A character is replaced by one of its own group. Capitals are in the same order as small letters.
GROUPS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
          "áàâäãéèêëíìîïóòôöõúùûü", "çñß", "ÁÀÂÄÃÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜ", "ÇÑẞ",
          "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕЁИОУЫЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ",
          # Polish, Czech, Turkish and other Latin letters; Ukrainian and Serbian ones; Greek
          "ąęěıőůűýåæø", "ćčďđğłńňřśşšťźżž", "ĄĘĚİŐŮŰÝÅÆØ", "ĆČĎĐĞŁŃŇŘŚŞŠŤŹŻŽ",
          "іїє", "ґўђћљњџј", "ІЇЄ", "ҐЎЂЋЉЊЏЈ",
          "αεηιουωάέήίόύώ", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩΆΈΉΊΌΎΏ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ")
ROUNDS = 4


def _number(key: Column, *parts: Column) -> Column:
    """A number under 2**32 that the secret key and ``parts`` decide."""
    digest = F.sha2(F.concat_ws("\x1f", key, *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def _moved(half: Column, step) -> Column:
    """``half`` with each character moved within its group by ``step`` of its place."""
    def move(char: Column, place: Column) -> Column:
        return reduce(lambda rest, group: F.when(
            F.instr(F.lit(group), char) > 0,
            F.substring(F.lit(group), F.pmod(F.instr(F.lit(group), char) - 1 + step(place),
                                             F.lit(len(group))).cast("int") + 1, F.lit(1))).otherwise(rest),
            GROUPS, char)

    return F.when(half == "", half).otherwise(F.array_join(F.transform(F.split(half, ""), move), ""))


def _rearranged(text: Column, key: Column) -> Column:
    """``text`` rearranged so that no two texts become the same, and none stays as it is.

    Each half is moved in turn by amounts that the other half decides. Then every character moves on
    by one, and the turns are undone in reverse. So if a text came back unchanged, moving on
    by one would have changed nothing either.
    """
    middle = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), middle).alias("a"),
                     F.substring(text, middle + 1, F.length(text)).alias("b"))
    turns = F.sequence(F.lit(1), F.lit(ROUNDS))
    there = F.aggregate(turns, start, lambda s, turn: F.struct(
        s["b"].alias("a"), _moved(s["a"], lambda place: _number(key, turn, F.lower(s["b"]), place)).alias("b")))
    on = F.transform(F.array(there), lambda s: F.struct(*[
        _moved(s[half], lambda place: F.lit(1)).alias(half) for half in ("a", "b")]))[0]
    back = F.aggregate(F.reverse(turns), on, lambda s, turn: F.struct(
        _moved(s["b"], lambda place: -_number(key, turn, F.lower(s["a"]), place)).alias("a"), s["a"].alias("b")))
    return F.concat(back["a"], back["b"])


def _moved_address(address: Column, key: Column) -> Column:
    octets = F.transform(F.split(address, r"\."), lambda x: x.cast("long"))
    start = F.struct((octets[0] * 256 + octets[1]).alias("a"), (octets[2] * 256 + octets[3]).alias("b"))
    end = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda s, turn: F.struct(
        s["b"].alias("a"), F.pmod(s["a"] + _number(key, turn, s["b"]), F.lit(65_536)).alias("b")))
    return F.concat_ws(".", *[x.cast("string") for half in (end["a"], end["b"])
                              for x in (F.floor(half / 256), half % 256)])


def _moved_digits(number: Column, key: Column) -> Column:
    """``number`` with its digits rearranged, whatever stands between them."""
    digits = F.split(_rearranged(F.regexp_replace(number, r"\D", ""), key), "")
    return F.array_join(F.zip_with(F.split(number, r"\d", -1), digits, lambda gap, digit: F.concat(
        F.coalesce(gap, F.lit("")), F.coalesce(digit, F.lit("")))), "")


def _moved_name(name: Column, key: Column) -> Column:
    """``name`` with each word rearranged up to its last letter."""
    def move(word: Column, gap: Column) -> Column:
        body = F.substring(word, F.lit(1), F.length(word) - 1)
        return F.concat(_rearranged(body, key), F.substring(word, -1, 1), F.coalesce(gap, F.lit("")))

    gaps = F.regexp_extract_all(name, F.lit("[ -]"), F.lit(0))
    return F.array_join(F.zip_with(F.split(name, "[ -]"), gaps, move), "")


def surrogate(entity: Column, key: Column) -> Column:
    """The replacement of one entity. Country codes, top-level domains and the last letter of each word
    of a name stay as they are."""
    country = F.regexp_extract(entity, _COUNTRY, 0)
    domain = F.regexp_extract(entity, r"(?<=@[^@]{1,250})\.[A-Za-z]+$", 0)
    return (F.when(entity.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}$"), _moved_address(entity, key))
            .when(~entity.rlike(r"[\p{L}@]"), F.concat(
                country, _moved_digits(F.substring(entity, F.length(country) + 1, F.length(entity)), key)))
            .when(entity.rlike(r"^\p{Lu}\p{L}+([ -]\p{Lu}\p{L}+)*$"), _moved_name(entity, key))
            .otherwise(F.concat(_rearranged(
                F.substring(entity, F.lit(1), F.length(entity) - F.length(domain)), key), domain)))


def _may_hold_entities(text: Column) -> Column:
    """False for texts that surely hold none: plain searches, much cheaper than the patterns."""
    return reduce(lambda some, word: some | F.lower(text).contains(word), _SECRETS,
                  text.rlike("[0-9@]") | _may_hold_names(text))


def _may_hold_names(text: Column) -> Column:
    return reduce(lambda some, word: some | text.contains(word), _TITLES, F.lit(False))


def _pattern(text: Column) -> Column:
    """What to look for in ``text``: all entities, and the words of its own names without a title."""
    names = F.when(_may_hold_names(text), F.regexp_extract_all(text, F.lit(ENTITIES["name"]), F.lit(0)))
    words = F.array_join(F.array_distinct(F.split(F.array_join(names, " "), "[ -]")), "|")
    word = F.concat(F.lit(r"(?=\p{Lu})(?iu:"), words, F.lit(r")(?!\p{L})"))
    mention = F.concat(F.lit(rf"{PATTERN}|(?<!\p{{L}})"), word, F.lit("(?:[ -]"), word, F.lit(")*"))
    return F.when(F.length(words) > 0, mention).otherwise(PATTERN)


def find_entities(text: Column) -> Column:
    """The personal data in ``text``, in order; null for a null text."""
    return F.when(_may_hold_entities(text), F.regexp_extract_all(text, _pattern(text), F.lit(0))).otherwise(
        F.when(text.isNotNull(), F.array().cast("array<string>")))


def replace_personal_data(documents: DataFrame, key: str, count: str | None = None) -> DataFrame:
    """``documents`` with the personal data in ``text`` replaced; other columns stay as they are.

    ``count`` names a column to add with the number of replaced entities (null for a null text).
    Null, empty and clean texts are returned unchanged, and equal rows stay equal. ``key`` is
    secret: whoever has it can undo the replacement.
    """
    found = F.col("found")
    parts = F.split(F.col("doc.text"), _pattern(F.col("doc.text")), -1)
    joined = F.array_join(F.zip_with(
        parts, F.transform(found, lambda e: surrogate(e, F.lit(key))),
        lambda part, new: F.concat(part, F.coalesce(new, F.lit("")))), "")
    text = F.when(F.size(found) > 0, joined).otherwise(F.col("doc.text"))
    nested = documents.select(F.struct("*").alias("doc"), find_entities(F.col("text")).alias("found"))
    kept = [text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in documents.columns]
    return nested.select(*kept, *([F.when(found.isNotNull(), F.size(found)).alias(count)] if count else []))


def surrogate_collisions(documents: DataFrame, key: str) -> DataFrame:
    """``surrogate, entities``: surrogates that several different entities share. Meant to be empty."""
    return (documents.select(F.explode(find_entities(F.col("text"))).alias("entity")).distinct()
            .groupBy(surrogate(F.col("entity"), F.lit(key)).alias("surrogate"))
            .agg(F.count("*").alias("entities")).where("entities > 1"))
