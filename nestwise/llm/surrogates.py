"""Personal data replaced by surrogates of the same kind.

E-mail addresses, network addresses, phone and card numbers, secrets and
titled names are replaced by made-up ones that look alike: letters stay
letters of their script and case, digits stay digits, a card number keeps a
valid check digit, and a name keeps the gender of its title.  A surrogate
follows from a secret key and the value, so one value has one surrogate in
every document.  All distinct values are checked for collisions: no two share
a surrogate, and none gets a value that really occurs.

Defined results: texts without personal data, and NULL texts, stay as they
are.  All columns and rows of the input are kept, repeated ones included.
A name is recognised by a title before it.  Wherever else the same text has
that full name or family name, it gets the same surrogate; given names alone,
and people who never have a title in a text, are not recognised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestwise.llm.rows import row_key, whole_text
from nestwise.llm.storage import written

_MALE = "Mr|Mister|Herr|Monsieur|Señor|господин|Господин|κύριος|Κύριος"
_FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mademoiselle|Señora|Señorita|госпожа|Госпожа|κυρία|Κυρία"
_NAME = r"\p{Lu}(?:[\p{L}-]|['’](?=\p{L}{2})){1,40}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: Phone numbers without a country code: three groups as in North America, or
#: groups after a leading zero.
_NATIONAL = r"[2-9]\d{2}[ .-][2-9]\d{2}[ .-]\d{4}|0[1-9](?:[ .-]\d{2}){4}" \
            r"|0[1-9]\d{0,3}[ /-]\d{3,4}[ -]?\d{3,5}"
_QUOTED = r"\"[^\"\s]++\"|'[^'\s]++'"
#: Without quotes, a value has six characters or a digit, and is no call.
_PLAIN = r"[^\s\"',;()\[\]{}<>]"
_BARE = rf"(?![=:]|{_PLAIN}*+[(\[])(?={_PLAIN}{{6}}|{_PLAIN}{{0,5}}\d){_PLAIN}*(?![.:!?]){_PLAIN}"

#: Kind -> what it looks like.  A match may hold words around the value.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,128}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    "address": rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",
    "phone": r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)"
             r"|(?<!\d)\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)"
             rf"|(?<!\d)(?:{_NATIONAL})(?![ .-]?\d)",
    "card": r"(?<!\d)(?:\d{4}[ -]?){3}\d{4}(?!\d)",
    "secret": r"(?i:token|secret(?:key)?|password|passwd|api[_-]?key)(?:[_-][\p{L}\p{N}]{1,32}){0,4}+[\"']?"
              rf"\s{{0,2}}(?:=>|:=|[=:])(?:\s{{0,2}}(?:{_QUOTED})|[ \t]{{0,2}}{_BARE})",
    "male": rf"(?<!\p{{L}})(?:{_MALE})\.? {_NAME}(?: {_NAME})?",
    "female": rf"(?<!\p{{L}})(?:{_FEMALE})\.? {_NAME}(?: {_NAME})?",
}
# Most places in a text are ruled out by one character.
_ANY = r"(?=[\d(+])(?<!\d)(?:{phone}|{address}|{card})" \
       r"|(?=[\p{{L}}\p{{N}}._%+-])(?<![\p{{L}}\p{{N}}])(?:{email}|{male}|{female})" \
       r"|(?=[TtSsPpAa]){secret}" \
       .format_map(PATTERNS)

#: Kind -> the value itself within a match, where that is not all of it.
_VALUES = {
    "phone": r"^(?:\+\d{1,3}[ .-]?)?(.+)$",
    "secret": r"^[^=:]+(?:=>|:=|[=:])\s*[\"']?(.+?)[\"']?$",
    "male": r"^\p{L}+\.? (.+)$",
    "female": r"^\p{L}+\.? (.+)$",
}

_DIGITS, _HEX = "0123456789", "0123456789abcdef"
_LATIN, _CYRILLIC, _GREEK = "abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшэюя", "αβγδεζηθικλμνξοπρστυφχψω"
_ALPHABETS = (
    (r"[0-9]", _DIGITS),
    (r"[\p{IsLatin}&&\p{Lu}]", _LATIN.upper()), (r"\p{IsLatin}", _LATIN),
    (r"[\p{IsCyrillic}&&\p{Lu}]", _CYRILLIC.upper()), (r"\p{IsCyrillic}", _CYRILLIC),
    (r"[\p{IsGreek}&&\p{Lu}]", _GREEK.upper()), (r"\p{IsGreek}", _GREEK),
)

#: Script -> given names by gender, and syllables of family names.
_NAMES = {
    "Cyrillic": (("Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Игорь", "Павел"),
                 ("Алла", "Вера", "Дарья", "Зоя", "Ирина", "Лидия", "Нина", "Ольга"),
                 ("ба", "ве", "го", "да", "зи", "ка", "ло", "ме", "но", "пе", "ра", "со", "ту", "фи")),
    "Greek": (("Άρης", "Γιώργος", "Ηλίας", "Κώστας", "Λουκάς", "Νίκος", "Πέτρος", "Σπύρος"),
              ("Άννα", "Ελένη", "Ζωή", "Ιωάννα", "Κατερίνα", "Μαρία", "Σοφία", "Χλόη"),
              ("βα", "γε", "δο", "ζα", "θι", "κα", "λο", "με", "νο", "πε", "ρα", "σο", "τυ", "φι")),
    "Latin": (("Adam", "Bruno", "Colin", "David", "Emil", "Felix", "Hugo", "Simon"),
              ("Alice", "Berta", "Clara", "Diana", "Emma", "Flora", "Greta", "Sonia"),
              ("ba", "ve", "go", "da", "zi", "ka", "lo", "me", "no", "pe", "ra", "so", "tu", "fi")),
}

#: After this many rounds the values of a format are nearly used up, and
#: surrogates grow longer.
_ROUNDS = 8


def _pick(choices: str | tuple, seed: Column, *salt: Column) -> Column:
    at = F.pmod(F.xxhash64(seed, *salt), F.lit(len(choices))).cast("int")
    if isinstance(choices, str):
        return F.substring(F.lit(choices), at + 1, 1)
    return F.get(F.array(*map(F.lit, choices)), at)


def _valid_card(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _look_alike(value: Column, seed: Column, alphabets: tuple = _ALPHABETS) -> Column:
    """Every letter and digit replaced by another of its alphabet."""
    def swap(char: Column, at: Column) -> Column:
        out = char
        for pattern, letters in reversed(alphabets):
            out = F.when(char.rlike(pattern), _pick(letters, seed, at)).otherwise(out)
        return out
    return F.array_join(F.transform(F.split(value, ""), swap), "")


def _name(value: Column, secret: str, grown: int, female: int) -> Column:
    """A given name, if there is one, and a family name.  Equal family names
    stay equal, whatever stands before them."""
    given = F.split(value, " ")
    family = F.sha2(F.concat(F.lit(f"{secret}|"), F.element_at(given, -1)), 256)
    first = F.sha2(F.concat(F.lit(f"{secret}|"), F.element_at(given, 1)), 256)
    out = None
    for script, (*names, syllables) in _NAMES.items():
        last = F.initcap(F.concat(*(_pick(syllables, family, F.lit(k)) for k in range(5 + grown))))
        full = F.when(F.size(given) > 1, F.concat(_pick(names[female], first), F.lit(" "), last)) \
            .otherwise(last)
        out = full if out is None else F.when(value.rlike(rf"\p{{Is{script}}}"), full).otherwise(out)
    return out


def _surrogates(values: DataFrame, secret: str, attempt: int) -> DataFrame:
    """``values`` with the surrogate that each gets in this attempt."""
    kind, value, seed = F.col("kind"), F.col("value"), F.col("seed")
    values = values.withColumn("seed", F.sha2(F.concat_ws(
        "|", F.lit(secret), F.lit(attempt), kind, value), 256)) \
        .withColumn("alike", _look_alike(value, seed))
    number = F.expr("left(alike, char_length(alike) - 1)")
    checked = F.concat(number, F.get(F.filter(
        F.array(*map(F.lit, _DIGITS)),
        lambda d: _valid_card(F.concat(F.regexp_replace(number, "[ -]", ""), d))), F.lit(0)))
    hexadecimal = _look_alike(value, seed, (("[0-9a-f]", _HEX), ("[A-F]", _HEX.upper())))
    octets = [(F.pmod(F.xxhash64(seed, F.lit(k)), F.lit(254)) + 1).cast("string") for k in range(4)]
    domain = F.sha2(F.concat(F.lit(f"{secret}|"), F.substring_index(value, "@", -1)), 256)
    host = F.concat(*(_pick(_LATIN, domain, F.lit(k)) for k in range(8)), F.lit(".example.org"))
    made = F.when(kind == "email", F.concat(_look_alike(F.substring_index(value, "@", 1), seed),
                                            F.lit("@"), host)) \
        .when(kind == "address", F.concat_ws(".", *octets)) \
        .when(kind == "male", _name(value, secret, attempt, 0)) \
        .when(kind == "female", _name(value, secret, attempt, 1)) \
        .when((kind == "card") & _valid_card(F.regexp_replace(value, "[ -]", "")), checked) \
        .when((kind == "secret") & value.rlike("^[0-9a-fA-F]+$"), hexadecimal) \
        .otherwise(F.col("alike"))
    if attempt >= _ROUNDS:
        made = F.concat(made, F.substring(seed, 1, attempt))
    return values.select("kind", "value", made.alias("surrogate"))


def surrogate_table(values: DataFrame, secret: str) -> DataFrame:
    """(kind, value, surrogate) for all distinct (kind, value) rows."""
    values = written(values.select("kind", "value").distinct(), "private-values")
    occupied = values.select("kind", F.col("value").alias("surrogate"), F.lit("").alias("owner"))
    pending, settled, attempt = values, None, 0
    while True:
        tried = written(_surrogates(pending, secret, attempt), "private-tried")
        # The smallest claim wins; "" marks what is taken already.
        owners = occupied.unionByName(tried.withColumnRenamed("value", "owner")) \
            .groupBy("kind", "surrogate").agg(F.min("owner").alias("owner"))
        judged = written(tried.join(owners, ["kind", "surrogate"])
                         .select("kind", "value", "surrogate", F.expr("value = owner").alias("won")),
                         "private-judged")
        won = judged.where("won").drop("won")
        settled = won if settled is None else settled.unionByName(won)
        pending = judged.where("NOT won").select("kind", "value")
        if pending.isEmpty():
            return settled
        occupied = occupied.unionByName(won.select("kind", "surrogate", F.lit("").alias("owner")))
        attempt += 1


def _known_names(value: Column, surrogate: Column) -> Column:
    """A titled name and its family name with what to put for them, in the
    order in which to look for them: longer ones first, and what had a title
    itself before what follows from a full name."""
    def entry(name: Column, put: Column, derived: int) -> Column:
        return F.struct((-F.char_length(name)).alias("rank"), name.alias("name"),
                        F.lit(derived).alias("derived"), put.alias("put"))
    return F.array(entry(value, surrogate, 0), entry(F.substring_index(value, " ", -1),
                                                     F.substring_index(surrogate, " ", -1), 1))


def _without_names(text: Column, names: Column) -> Column:
    """``text`` with every whole-word mention of the known names replaced."""
    # Names hold letters, apostrophes, hyphens and spaces, so they are patterns.
    pattern = F.concat(F.lit(r"(?=\p{Lu})(?<![\p{L}\p{N}])(?:"), F.array_join(names["name"], "|"),
                       F.lit(r")(?![\p{L}\p{N}])"))
    puts = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda mention: F.get(
        F.filter(names, lambda known: known["name"] == mention), F.lit(0))["put"])
    return F.when(F.size(names) == 0, text).otherwise(F.array_join(F.zip_with(
        F.split(text, pattern, -1), puts,
        lambda gap, put: F.concat(gap, F.coalesce(put, F.lit("")))), ""))


def replace_private(docs: DataFrame, secret: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced.  ``secret`` is the
    key that surrogates follow from."""
    text = whole_text(docs)
    holds = text.rlike(_ANY)
    match = F.col("match")
    kind, value = F.lit("secret"), match
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(match.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    for name, pattern in _VALUES.items():
        value = F.when(F.col("kind") == name, F.regexp_extract(match, pattern, 1)).otherwise(value)
    value = F.when(F.col("kind") == "email", F.lower(match)).otherwise(value)
    found = written(
        docs.where(holds).select(*row_key(docs), F.posexplode(
            F.regexp_extract_all(text, F.lit(_ANY), F.lit(0))).alias("pos", "match"))
        .withColumn("kind", kind).withColumn("value", value), "private-found")

    same_case = F.when((F.col("kind") == "email") & (match == F.upper(match)), F.upper("surrogate")) \
        .otherwise(F.col("surrogate"))
    inner = F.when(F.col("kind") == "email", match).otherwise(F.col("value"))
    # The value is the last place in the match that reads like it.
    start = F.char_length(match) - F.char_length(inner) + 2 \
        - F.call_function("instr", F.reverse(match), F.reverse(inner))
    put = F.overlay(match, same_case, start, F.char_length(inner))
    replaced = found.join(surrogate_table(found, secret), ["kind", "value"]) \
        .select("doc", "version", F.struct("pos", put.alias("put")).alias("part"),
                F.when(F.col("kind").isin("male", "female"),
                       _known_names(F.col("value"), F.col("surrogate"))).alias("names")) \
        .groupBy("doc", "version").agg(F.sort_array(F.collect_set("part")).alias("parts"),
                                       F.sort_array(F.flatten(F.collect_set("names"))).alias("names"))

    doc, version = row_key(docs)
    rebuilt = F.array_join(F.zip_with(
        F.split(text, _ANY, -1), F.col("parts.put"),
        lambda gap, put: F.concat(_without_names(gap, F.col("names")), F.coalesce(put, F.lit("")))), "")
    changed = docs.where(holds).join(replaced, (doc == replaced["doc"])
                                     & (version == replaced["version"])) \
        .select(*(rebuilt.alias(c) if c == "text" else docs[c] for c in docs.columns))
    return docs.where(~holds).union(changed)
