"""Replacement of personal data by surrogates, in SQL functions only.

Every e-mail address, phone, card or account number, IP address, credential and
titled name gets a surrogate of its own kind: digits for digits, letters of the
same script and case, valid IP numbers, first names of the gender that the name
or its title tells. A titled full name is also replaced where its document has it
without the title. Surrogates
follow from a secret key, so an entity has the same one wherever it appears,
however it is spaced. Two entities never share a surrogate, and none is another
entity of the corpus: such collisions are found and drawn again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlens.llm.quality import let
from playerlens.llm.tables import written

MALE, FEMALE = "Mr|Herrn?|Señor|Monsieur", "Mrs|Ms|Miss|Frau|Señora|Madame"
TITLES = rf"(?:{FEMALE}|{MALE}|Dr|Prof)\.?"
LABEL = r"""(?i:password|passwd|pwd|token|secret|api_?key)\s{0,3}[=:]\s{0,3}["']?"""
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "secret": rf"""(?<![\p{{L}}\p{{N}}]){LABEL}[^\s"'#$%&*!,;]{{6,}}"""
    r"|(?<![\p{L}\p{N}])(?:AKIA[0-9A-Z]{16}|(?=[a-fA-F]*+[0-9])[0-9a-fA-F]{32,}+)(?![\p{L}\p{N}])"
    # IBANs and IPv6 addresses.
    r"|(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])"
    r"|(?<![\p{L}\p{N}:])(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}(?![\p{L}\p{N}:])",
    "name": rf"(?<!\p{{L}}){TITLES} \p{{Lu}}[\p{{L}}'-]++(?: \p{{Lu}}[\p{{L}}'-]++)?",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "number": r"(?<![\p{L}\p{N}])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\d{3}[ .-]\d{3}[ .-]\d{4})(?!\d)"
    # National forms: 06 12 34 56 78, 0171 2345678 and 078-05-1120.
    r"|(?<![\p{L}\p{N}.+-])(?:0\d(?:[ .-]\d\d){4}|0\d{2,4}[ /-]\d{6,8}|\d{3}-\d\d-\d{4})(?![\p{L}\p{N}]|[.-]\d)"
    r"|(?<![\p{L}\p{N}])\+\d(?:[ .-]?\d){7,13}(?!\d)|(?<![\p{L}\p{N}.])\d(?:[ -]?\d){12,18}(?![\p{L}\p{N}])",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# Every match has one of these; most texts have none and are passed over quickly.
SIGNS = rf"[0-9@=:]|{TITLES} \p{{Lu}}"
# What stays in front of a name or credential.
KEPT_FRONT = rf"^(?:{TITLES} |{LABEL})"
ALPHABETS = (
    "0123456789",
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
    "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
)
FIRST_NAMES = (
    ("James", "John", "Robert", "Michael", "David", "Thomas", "Daniel", "Paul", "Peter", "Carlos", "Pierre", "Hans"),
    ("Mary", "Anna", "Linda", "Susan", "Sarah", "Laura", "Maria", "Julia", "Emma", "Carmen", "Claire", "Helga"),
)
MOST_DRAWS = 40


def entity_kind(found: Column) -> Column:
    """Kind of a match, by the first pattern that matches it whole."""
    kind = F.lit("number")
    for name in reversed([n for n in PATTERNS if n != "number"]):
        kind = F.when(found.rlike(f"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    return kind


def entity_key(kind: Column, found: Column) -> Column:
    """What makes two matches the same entity: digits of numbers, addresses
    without case, names and credentials without what stands before them."""
    return (
        F.when(kind == "number", F.regexp_replace(found, r"\D", ""))
        .when(kind == "email", F.lower(found))
        .when(kind == "ip", found)
        .otherwise(F.regexp_replace(found, KEPT_FRONT, ""))
    )


def gender(found: Column) -> Column:
    """Place in :data:`FIRST_NAMES` of the gender that a name's title gives."""
    return F.when(found.rlike(rf"^(?:{FEMALE})\.? "), 1).when(found.rlike(rf"^(?:{MALE})\.? "), 0)


def surrogate(kind: Column, key: Column, gender: Column, secret: str, draw: Column) -> Column:
    """The keyed replacement of an entity at a given draw."""
    digest = F.sha2(F.concat_ws("\n", F.lit(secret), kind, key, draw.cast("string")), 256)
    return let(digest, lambda seed: _surrogate(kind, key, gender, seed, draw))


def _surrogate(kind: Column, key: Column, gender: Column, seed: Column, draw: Column) -> Column:
    def letters(text: Column, part: int = 0) -> Column:
        """Letters for letters; parts of an entity get letters of their own."""

        def letter(c: Column, i: Column, hexadecimal: Column) -> Column:
            def pick(choices: str, size: Column) -> Column:
                return F.substring(F.lit(choices), F.pmod(F.xxhash64(seed, i, F.lit(part)), size).cast("int") + 1, F.lit(1))

            # Letters outside the alphabets, such as accented ones, become Latin.
            out = F.when(c.rlike(r"\p{Ll}"), pick(ALPHABETS[1], F.lit(26))).when(c.rlike(r"\p{Lu}"), pick(ALPHABETS[2], F.lit(26)))
            out = out.otherwise(c)
            for a in ALPHABETS:
                size = F.when(hexadecimal, 6).otherwise(26) if len(a) == 26 else F.lit(len(a))
                out = F.when(F.contains(F.lit(a), c), pick(a, size)).otherwise(out)
            return out

        return let(text.rlike("^[0-9a-fA-F:]+$"), lambda h: F.array_join(F.transform(F.split(text, ""), lambda c, i: letter(c, i, h)), ""))

    # Short entities may have too few surrogates of their length: later draws are longer.
    more = F.when(draw > 3, F.substring(F.regexp_replace(seed, "[^0-9]", ""), F.lit(1), draw - 3)).otherwise("")
    more_letters = F.when(draw > 3, F.substring(F.translate(seed, "0123456789", "ghijklmnop"), F.lit(1), draw - 3)).otherwise("")
    octet = lambda i, low, n: (F.pmod(F.xxhash64(seed, F.lit(i)), F.lit(n)) + low).cast("string")
    name = F.split(key, " ")
    known = F.when(name[0].isin(*FIRST_NAMES[0]), 0).when(name[0].isin(*FIRST_NAMES[1]), 1)
    # A name of one part is a surname. Other scripts keep their letters.
    known = F.coalesce(known, F.when((F.size(name) > 1) & name[0].rlike(r"^[\p{IsLatin}'-]+$"), gender))
    names = F.get(F.array(*[F.array(*map(F.lit, n)) for n in FIRST_NAMES]), known)
    first = F.coalesce(F.get(names, F.pmod(F.xxhash64(seed), F.size(names)).cast("int")), letters(name[0]))
    return (
        F.when(kind == "ip", F.concat_ws(".", octet(0, 1, 223), octet(1, 0, 256), octet(2, 0, 256), octet(3, 1, 254)))
        .when(kind == "email", F.concat(letters(F.substring_index(key, "@", 1)), more, F.lit("@"), letters(F.regexp_extract(key, r"@(.*)\.", 1), 1), F.lit(".example")))
        .when(kind == "number", F.concat(letters(key), more))
        .when(kind == "name", F.concat(F.concat_ws(" ", first, F.when(F.size(name) > 1, letters(F.get(name, F.lit(1)), 1))), more_letters))
        .otherwise(F.concat(letters(key), more))
    )


def surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """One distinct surrogate for each distinct (kind, key)."""
    entities = written(entities.groupBy("kind", "key").agg(F.max("gender").alias("gender")), "entities")
    done, open_ = None, entities
    for draw in range(MOST_DRAWS):
        drawn = open_.withColumn("surrogate", surrogate(F.col("kind"), F.col("key"), F.col("gender"), secret, F.lit(draw)))
        # Of entities with one surrogate the first keeps it, unless it is taken.
        taken = entities.select("kind", F.col("key").alias("surrogate"))
        if done is not None:
            taken = taken.unionByName(done.select("kind", "surrogate"))
        free = drawn.join(taken, ["kind", "surrogate"], "left_anti").groupBy("kind", "surrogate").agg(F.min("key").alias("key"))
        free = written(free.select("kind", "key", "surrogate"), "surrogates")
        done = free if done is None else done.unionByName(free)
        open_ = open_.join(free, ["kind", "key"], "left_anti")
        if open_.isEmpty():
            return done
    raise ValueError(f"no distinct surrogates after {MOST_DRAWS} draws")


def in_format_of(found: Column, kind: Column, value: Column) -> Column:
    """A surrogate as this match was written: same spacing, case and front."""
    gaps = F.split(found, r"\d", -1)
    digits = F.concat(
        F.array_join(F.transform(gaps, lambda g, i: F.concat(g, F.substring(value, i + 1, F.when(i < F.size(gaps) - 1, 1).otherwise(0)))), ""),
        F.substring(value, F.size(gaps), F.length(value)),
    )
    return (
        F.when(kind == "number", digits)
        .when((kind == "email") & (found == F.upper(found)), F.upper(value))
        .when(kind.isin("name", "secret"), F.concat(F.regexp_extract(found, KEPT_FRONT, 0), value))
        .otherwise(value)
    )


def replace_private_data(docs: DataFrame, secret: str) -> DataFrame:
    """Replace personal data in every whole text by surrogates.

    Adds n_replaced; a column of that name is replaced. Other columns, null
    texts and texts without personal data stay as they are, and so do
    repeated rows. ``secret`` is the key: without it surrogates can't be
    traced back by hashing guesses."""
    docs = docs.drop("n_replaced")
    has = F.coalesce(F.when(F.col("text").rlike(SIGNS), F.col("text").rlike(ANY)), F.lit(False))
    clean = docs.where(~has).withColumn("n_replaced", F.lit(0))
    # Rows with personal data get a number that stays, as the table is written.
    found = written(
        docs.where(has).select(
            F.struct(*docs.columns).alias("_doc"),
            F.monotonically_increasing_id().alias("_row"),
            F.regexp_extract_all("text", F.lit(ANY), F.lit(0)).alias("_found"),
        ),
        "private-data",
    )
    each = found.select("_row", F.posexplode("_found").alias("_at", "_match")).withColumn("kind", entity_kind(F.col("_match")))
    each = each.withColumns({"key": entity_key(F.col("kind"), F.col("_match")), "gender": F.when(F.col("kind") == "name", gender(F.col("_match")))})
    new = (
        each.join(surrogates(each, secret), ["kind", "key"])
        .groupBy("_row")
        .agg(
            F.sort_array(F.collect_list(F.struct("_at", in_format_of(F.col("_match"), F.col("kind"), F.col("surrogate")).alias("_new")))).alias("_new"),
            F.array_sort(F.collect_set(F.when((F.col("kind") == "name") & F.contains("key", F.lit(" ")), F.struct("key", "surrogate")))).alias("_names"),
        )
    )
    between = F.split(F.col("_doc.text"), ANY, -1)
    text = F.array_join(F.transform(between, lambda x, i: F.concat(x, F.coalesce(F.get(F.col("_new._new"), i), F.lit("")))), "")
    # Full names also go where they stand without a title.
    alone = lambda name: F.concat(F.lit(r"(?<!\p{L})"), name, F.lit(r"(?!\p{L})"))
    text = F.aggregate("_names", text, lambda t, n: F.regexp_replace(t, alone(n["key"]), n["surrogate"]))
    replaced = found.join(new, "_row").withColumn("_text", text)
    columns = [F.col("_text").alias("text") if c == "text" else F.col(f"_doc.{c}").alias(c) for c in docs.columns]
    return clean.unionByName(replaced.select(*columns, F.size("_found").alias("n_replaced")))
