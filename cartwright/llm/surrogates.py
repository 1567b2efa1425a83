"""Keyed surrogates for personal data in texts, with Spark SQL functions only.

Detected values are replaced by made-up ones of the same type and format: digits stay digits,
a network address stays one, a secret keeps its length and case, and a name after a title
keeps its gender and script.  A surrogate depends on a secret key and on the value in its
plain form, so the same person, number or address gets the same one wherever and however it
is written, and nobody without the key can link them.  A name that follows a title somewhere
in a text is replaced in all of that text, also where it stands without one, unless it is an everyday word too.

Two values could get the same surrogate, or one that is another value of the corpus.  All
distinct values are checked for that, and those that clash take their next surrogate until
none do.  Only these exceptions travel back to the documents; the rest is computed in place.

Defined results: a null text stays null, and texts without findings stay as they are.
Repeated rows get equal texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.common import small_or_shuffled, written
from cartwright.sources.tables import read_table

#: Titles before a name, by script and gender.
TITLES = {
    ("latin", "f"): ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Sra", "Señora"),
    ("latin", "m"): ("Mr", "Herr", "Monsieur", "Sr", "Señor"),
    ("cyrillic", "f"): ("г-жа", "госпожа"),
    ("cyrillic", "m"): ("г-н", "господин"),
}
#: Syllables that a hash's hexadecimal digits stand for in made-up names, by script.
SYLLABLES = {
    "latin": ("ba", "ce", "di", "fo", "gu", "ha", "ke", "li", "mo", "nu", "pa", "re", "si", "to", "vu", "za"),
    "cyrillic": ("ба", "ве", "ги", "до", "жу", "за", "ке", "ли", "мо", "ну", "па", "ре", "си", "то", "фу", "ша"),
}
#: Endings of made-up first names, by script and gender.
ENDINGS = {("latin", "f"): "na", ("latin", "m"): "rd", ("cyrillic", "f"): "на", ("cyrillic", "m"): "мир"}

#: Titles that a full stop may follow; after another word it ends a sentence.
SHORTENED = ("Mrs", "Ms", "Sra", "Mr", "Sr")
_OTHER = "|".join(t for titles in TITLES.values() for t in titles if t not in SHORTENED)
TITLE = rf"(?:(?:{'|'.join(SHORTENED)})\.?|{_OTHER}) "
NAME = r"\p{Lu}(?:(?!'s(?![\p{L}\p{N}]))[\p{L}'-])*\p{Ll}(?![\p{L}\p{N}])"
#: Capitalised words of names that identify nobody when they stand alone.
PARTICLES = ("al", "da", "das", "de", "del", "della", "den", "der", "di", "do", "dos", "du", "el", "la", "las", "le", "les",
             "los", "the", "van", "von")
#: Everyday words and offices that are also written after titles; without one they are taken for the word.
ORDINARY = (
    "can", "may", "might", "must", "shall", "will", "and", "but", "for", "he", "her", "his", "it", "not", "our", "she",
    "that", "their", "they", "this", "we", "when", "who", "you", "your", "april", "august", "june", "monday", "friday",
    "sunday", "spring", "summer", "winter", "ambassador", "bishop", "captain", "chair", "chairman", "chairwoman",
    "chancellor", "director", "doctor", "general", "governor", "judge", "justice", "king", "major", "mayor", "minister",
    "premier", "president", "prince", "princess", "professor", "queen", "secretary", "senator", "speaker", "baker", "bell",
    "bill", "black", "brook", "brown", "bush", "butler", "church", "cook", "daisy", "dawn", "day", "faith",
    "field", "fisher", "forest", "fox", "frank", "grace", "grant", "gray", "green", "hall", "heather", "hill", "holly",
    "hope", "hunter", "ivy", "joy", "lake", "lane", "lily", "long", "love", "mark", "mason", "miller", "moon", "olive",
    "page", "park", "pearl", "pierce", "pope", "price", "rich", "river", "rock", "rose", "ruby", "short", "star", "stone",
    "street", "violet", "ward", "water", "west", "white", "wood", "young", "gott", "herr", "kaiser", "klein", "koch",
    "könig", "lang", "präsident", "président", "presidente", "richter", "schwarz", "stein", "wolf", "президент", "министр",
)
#: What each type looks like; earlier types win.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "name": rf"(?<!\p{{L}}){TITLE}{NAME}(?: {NAME})?",
    "secret": r"(?<![\p{L}\p{N}])(?=[A-Fa-f]*\d)(?=\d*[A-Fa-f])[0-9A-Fa-f]{32,64}(?![\p{L}\p{N}])",
    "token": r"(?<![\p{L}\p{N}])(?:A[KS]IA[A-Z\d]{16}|gh[oprsu]_[A-Za-z\d]{36})(?![\p{L}\p{N}])",
    "iban": r"(?<![\p{L}\p{N}])(?=(?:[A-Z ]*\d){10})[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?![\p{L}\p{N}])",
    "card": (r"(?<![\p{L}\p{N}])(?:\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}"
             r"|3[0689]\d\d[ -]?\d{6}[ -]?\d{4}|4\d{12}|[456]\d{18})(?![\p{L}\p{N}])"),
    "phone": r"(?<![\p{L}\p{N}+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[.-])\d{3,4}[ .-]\d{3,4}(?!\p{N})",
    "international_phone": r"(?<![\p{L}\p{N}+])\+\d{1,3}(?:[ .-]?\d{2,4}){3,5}(?!\p{N})",
    "local_phone": r"(?<![\p{L}\p{N}.,+-])0[1-9]\d{1,3}[ /-]\d{5,8}(?![\p{L}\p{N}-])",
    "social_security": r"(?<![\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{N}-])",
    "address": r"(?<![\p{N}.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\p{N})",
    "long_address": (r"(?<![\p{L}\p{N}:.])(?=[A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
                     r"|(?=(?:[0-9A-Fa-f]*:){2,7}[0-9A-Fa-f]*(?![0-9A-Fa-f:]))(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4})*)?"
                     r"::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4})*)?)(?![\p{L}:]|\.?\p{N})"),
}
#: How access tokens begin, which surrogates keep.
TOKEN_START = "^(?:A[KS]IA|gh[oprsu]_)"
#: A phone number's country code, which surrogates keep.
COUNTRY_CODE = r"^\+\d{1,3}(?=\D)"
ANY = "|".join(p.replace(r"([ -]?)", r"(?<gap>[ -]?)").replace(r"\1", r"\k<gap>") for p in PATTERNS.values())
MAX_ROUNDS = 20


def let(value: Column, use) -> Column:
    """``use`` of a value that is computed once, so that the expression stays small."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def type_of(value: Column) -> Column:
    """The type of a found value."""
    out = F.when(value.contains("@"), "email")
    out = out.when(value.rlike(f"^{TITLE}"), "name")
    for kind in ("secret", "token", "iban", "card", "phone", "international_phone", "local_phone", "social_security"):
        out = out.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), kind.rsplit("_", 1)[-1] if "phone" in kind else kind)
    return out.when(value.contains(":"), "long_address").otherwise("address")


def plain_parts(value: Column) -> Column:
    """What identifies a value, without its format: an array of (type, plain) structs.

    A name has a family name, and before it perhaps a first name with its gender.
    """
    part = lambda name, plain: F.struct(F.lit(name).alias("type") if isinstance(name, str) else name.alias("type"),
                                        plain.alias("plain"))
    words = F.split(F.regexp_replace(value, f"^{TITLE}", ""), " ")
    family = part("family", F.lower(F.element_at(words, -1)))
    first = part("first", F.concat(gender_of(value), F.lit(" "), F.lower(words[0])))
    digits = F.regexp_replace(value, r"[^\p{L}\p{N}]", "")
    local = F.regexp_replace(F.regexp_replace(value, COUNTRY_CODE, ""), r"\D", "")
    return let(type_of(value), lambda kind: (
            F.when(kind == "name", F.when(F.size(words) > 1, F.array(first, family)).otherwise(F.array(family)))
            .when(kind == "email", F.array(part("email", F.lower(value))))
            .when(kind == "address", F.array(part("address", value)))
            .when(kind == "long_address", F.array(part("long_address", full_address(value))))
            .when(kind == "phone", F.array(part("phone", local)))
            .otherwise(F.array(part(kind, F.lower(digits))))))


def full_address(value: Column) -> Column:
    """An IPv6 address with all its groups and digits."""
    halves = F.split(value, "::")
    left, right = (F.filter(F.split(F.coalesce(F.get(halves, F.lit(i)), F.lit("")), ":"), lambda g: g != "") for i in (0, 1))
    zeros = F.array_repeat(F.lit("0"), F.lit(8) - F.size(left) - F.size(right))
    return F.array_join(F.transform(F.concat(left, zeros, right), lambda g: F.lpad(F.lower(g), 4, "0")), ":")


def made_up_address(digest: Column) -> Column:
    """An IPv6 address of the range for private networks."""
    return F.concat(F.lit("fd"), F.substring(digest, 1, 2), *(F.concat(F.lit(":"), F.substring(digest, 4 * i - 1, 4))
                                                              for i in range(1, 8)))


def gender_of(value: Column) -> Column:
    titles = "|".join(t for (_, gender), names in TITLES.items() if gender == "f" for t in names)
    return F.when(value.rlike(rf"^(?:{titles})\.? "), "f").otherwise("m")


def keyed_hash(key: str, part: Column, attempt: Column) -> Column:
    """64 hexadecimal digits that only the key's holder can compute."""
    inner = F.sha2(F.concat_ws("\x1f", F.lit(key), part["type"], part["plain"], attempt.cast("string")), 256)
    return F.sha2(F.concat(F.lit(key), inner), 256)


def made_up_word(digest: Column, script: str, syllables: int) -> Column:
    """A capitalised word with a syllable for each of the first digits of a hash."""
    table = F.array(*map(F.lit, SYLLABLES[script]))
    digits = F.split(F.substring(digest, 1, syllables), "")
    return F.initcap(F.array_join(F.transform(digits, lambda d: F.element_at(
        table, (F.instr(F.lit("0123456789abcdef"), d)).cast("int"))), ""))


def with_digits(value: Column, digest: Column) -> Column:
    """``value`` with its digits replaced in turn by digits that the hash gives."""
    digits = F.translate(digest, "abcdef", "274916")
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    return F.aggregate(F.split(value, ""), start, lambda done, c: F.when(
        c.rlike(r"^\p{N}$"), F.struct(F.concat(done["text"], digits.substr(done["next"], F.lit(1))).alias("text"),
                                      (done["next"] + 1).alias("next")))
        .otherwise(F.struct(F.concat(done["text"], c).alias("text"), done["next"].alias("next"))))["text"]


def with_check_digit(value: Column) -> Column:
    """A card number whose last digit is replaced by the check digit of the others."""
    kept = F.substring(value, F.lit(1), F.length(value) - 1)
    digits = F.split(F.reverse(F.regexp_replace(kept, r"\D", "")), "")
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    weighed = F.transform(digits, lambda d, i: F.when(i % 2 == 0, doubled(d.cast("int"))).otherwise(d.cast("int")))
    total = F.aggregate(weighed, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))
    return F.concat(kept, (F.pmod(-total, F.lit(10))).cast("string"))


def surrogate(key: str, value: Column, attempt_of) -> Column:
    """The made-up value for a found one; ``attempt_of`` gives the attempt for a (type, plain) part."""
    hashed = lambda part: keyed_hash(key, part, attempt_of(part))
    return let(F.struct(type_of(value).alias("kind"), F.transform(plain_parts(value), hashed).alias("digests")),
               lambda known: in_format(value, known["kind"], known["digests"]))


def in_format(value: Column, kind: Column, digests: Column) -> Column:
    """The made-up value that the hashes of a value's parts stand for."""
    digest, given = F.element_at(digests, -1), digests[0]
    octet = lambda i: (F.conv(F.substring(digest, 2 * i + 1, 2), 16, 10).cast("int") % 254 + 1).cast("string")
    title = F.regexp_extract(value, f"^{TITLE}", 0)

    def name(script: str) -> Column:
        ending = F.when(gender_of(value) == "f", ENDINGS[script, "f"]).otherwise(ENDINGS[script, "m"])
        before = F.concat(made_up_word(given, script, 5), ending, F.lit(" "))
        return F.concat(title, F.when(F.size(digests) > 1, before).otherwise(""), made_up_word(digest, script, 7))

    names = F.when(value.rlike(r"\p{IsCyrillic}"), name("cyrillic")).otherwise(name("latin"))
    email = F.concat(F.lower(made_up_word(digest, "latin", 6)), F.lit("."), F.substring(digest, 20, 6), F.lit("@example.org"))
    length = F.length(value)
    secret = F.when(value == F.upper(value), F.upper(F.substring(digest, 1, 64))).otherwise(digest).substr(F.lit(1), length)
    start = F.regexp_extract(value, TOKEN_START, 0)
    token = F.concat(start, F.when(value == F.upper(value), F.upper(digest)).otherwise(digest).substr(
        F.lit(1), length - F.length(start)))
    return (F.when(kind == "email", email).when(kind == "name", names).when(kind == "secret", secret)
            .when(kind == "token", token).when(kind == "card", with_check_digit(with_digits(value, digest)))
            .when(kind == "address", F.concat_ws(".", *map(octet, range(4))))
            .when(kind == "long_address", made_up_address(digest))
            .when(kind == "phone", F.concat(F.regexp_extract(value, COUNTRY_CODE, 0),
                                            with_digits(F.regexp_replace(value, COUNTRY_CODE, ""), digest)))
            .otherwise(with_digits(value, digest)))


def plain_surrogate(key: str, part: Column, attempt: Column) -> Column:
    """What a part's surrogate looks like without format, to compare it with others of its type.

    Names, e-mail and network addresses are compared by the digits of the hash that they show.
    """
    return let(keyed_hash(key, part, attempt), lambda digest: plain_form(part, digest))


def plain_form(part: Column, digest: Column) -> Column:
    octets = F.concat_ws(".", *((F.conv(F.substring(digest, 2 * i + 1, 2), 16, 10).cast("int") % 254 + 1).cast("string")
                                for i in range(4)))
    return (F.when(part["type"] == "family", F.lower(made_up_word(digest, "latin", 7)))
            .when(part["type"] == "first", F.concat(F.substring(part["plain"], 1, 2), F.lower(made_up_word(digest, "latin", 5))))
            .when(part["type"] == "email", F.concat(F.substring(digest, 1, 6), F.substring(digest, 20, 6)))
            .when(part["type"] == "address", octets)
            .when(part["type"] == "long_address", made_up_address(digest))
            .when(part["type"] == "token", F.substring(digest, 1, 16))
            .when(part["type"] == "card", with_check_digit(with_digits(part["plain"], digest)))
            .when(part["type"] == "secret", F.substring(digest, F.lit(1), F.length(part["plain"])))
            .otherwise(with_digits(part["plain"], digest)))


def found_values(text: Column) -> Column:
    """All values to replace, in order.  Texts without a digit, an @ or a title aren't searched."""
    worth = text.rlike("[0-9@]")
    for titles in TITLES.values():
        for title in titles:
            worth |= text.contains(title)
    return F.when(worth, F.regexp_extract_all(text, F.lit(ANY), 0)).otherwise(F.array().cast("array<string>"))


def known_names(found: Column) -> Column:
    """The words of all titled names among found values, family names first: (is_first, word, part) structs."""
    def words(value: Column) -> Column:
        return F.zip_with(F.split(F.regexp_replace(value, f"^{TITLE}", ""), " "), plain_parts(value), lambda word, part: F.struct(
            (part["type"] == "first").alias("is_first"), word.alias("word"), part.alias("part")))
    names = F.flatten(F.transform(F.filter(found, lambda v: v.rlike(f"^{TITLE}")), words))
    return F.array_sort(F.array_distinct(F.filter(names, lambda n: ~F.lower(n["word"]).isin(*PARTICLES, *ORDINARY))))


def any_or_named(names: Column) -> Column:
    """The pattern of all values and of the given names without a title; of two names the longer one is tried first."""
    words = F.flatten(F.transform(names, lambda n: F.array(n["word"], F.upper(n["word"]))))
    return F.concat(F.lit(ANY + r"|(?<![\p{L}\p{N}])(?:"), F.array_join(F.sort_array(words, asc=False), "|"),
                    F.lit(r")(?![\p{L}\p{N}])"))


def name_surrogate(key: str, value: Column, part: Column, attempt_of) -> Column:
    """The made-up word for a name without a title, the same as after one."""
    return let(keyed_hash(key, part, attempt_of(part)), lambda digest: name_in_format(value, part, digest))


def name_in_format(value: Column, part: Column, digest: Column) -> Column:
    def name(script: str) -> Column:
        ending = F.when(part["plain"].startswith("f "), ENDINGS[script, "f"]).otherwise(ENDINGS[script, "m"])
        return F.when(part["type"] == "first", F.concat(made_up_word(digest, script, 5), ending)).otherwise(
            made_up_word(digest, script, 7))

    word = F.when(value.rlike(r"\p{IsCyrillic}"), name("cyrillic")).otherwise(name("latin"))
    return let(word, lambda w: F.when(value == F.upper(value), F.upper(w)).otherwise(w))


def attempts(parts: DataFrame, key: str) -> DataFrame:
    """The (part, attempt) of all distinct parts whose first surrogate isn't theirs alone."""
    state = written(parts.select("part").distinct().withColumn("attempt", F.lit(0)), "surrogate-parts")
    for _ in range(MAX_ROUNDS):
        shown = state.withColumn("shown", plain_surrogate(key, F.col("part"), F.col("attempt")))
        claims = (shown.select(F.col("part.type").alias("type"), "shown", "attempt", F.col("part.plain").alias("plain"))
                  .union(state.select("part.type", "part.plain", F.lit(-1), F.lit(""))))
        owners = claims.groupBy("type", "shown").agg(F.count("*").alias("n"), F.min(F.struct("attempt", "plain")).alias("owner"))
        lost = (shown.join(owners.where("n > 1"), (F.col("part.type") == owners["type"]) & (shown["shown"] == owners["shown"]))
                .where("owner.attempt < attempt or owner.plain != part.plain").select("part"))
        lost = written(lost, "surrogate-clashes")
        if lost.isEmpty():
            break
        state = written(state.join(lost.withColumn("lost", F.lit(1)), "part", "left")
                        .select("part", (F.col("attempt") + F.coalesce("lost", F.lit(0))).alias("attempt")), "surrogate-parts")
    else:
        raise RuntimeError(f"surrogates still clash after {MAX_ROUNDS} rounds")
    return state.where("attempt > 0")


def replaced(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and the number of replaced values in ``n_replaced``.

    The columns of ``docs`` are in the struct ``carried``, but for the text.
    """
    found = docs.select("doc_id", F.explode(found_values(F.col("text"))).alias("value"))
    parts = written(found.select("doc_id", F.explode(plain_parts(F.col("value"))).alias("part")), "surrogate-found")
    again = attempts(parts, key)
    entry = F.struct(F.concat_ws("\x1f", "part.type", "part.plain").alias("key"), F.col("attempt").alias("value"))
    exceptions = (parts.distinct().join(again, "part").groupBy("doc_id")
                  .agg(F.map_from_entries(F.collect_set(entry)).alias("attempts")))
    exceptions = small_or_shuffled(written(exceptions, "surrogate-exceptions"))
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    rows = docs.select(others.alias("carried"), "text", found_values(F.col("text")).alias("found"))
    rows = rows.withColumn("names", known_names(F.col("found")))
    rows = rows.join(exceptions, F.col("carried.doc_id").eqNullSafe(exceptions["doc_id"]), "left")

    def attempt_of(part: Column) -> Column:
        return F.coalesce(F.col("attempts")[F.concat_ws("\x1f", part["type"], part["plain"])], F.lit(0))

    def new(value: Column) -> Column:
        same = F.get(F.filter("names", lambda n: F.lower(n["word"]) == F.lower(value)), F.lit(0))["part"]
        return let(same, lambda part: F.when(part.isNotNull(), name_surrogate(key, value, part, attempt_of)).otherwise(
            surrogate(key, value, attempt_of)))

    named, pattern = F.size("names") > 0, any_or_named(F.col("names"))
    rows = rows.select("carried", "text", "names", "attempts",
                       F.when(named, F.regexp_extract_all("text", pattern, F.lit(0))).otherwise(F.col("found")).alias("found"),
                       F.when(named, F.split("text", pattern, -1)).when(F.size("found") > 0, F.split("text", ANY, -1)).alias("gaps"))
    made_up = F.concat(F.transform("found", new), F.array(F.lit("")))
    text = F.array_join(F.zip_with("gaps", made_up, lambda gap, value: F.concat(gap, value)), "")
    return rows.select("carried", F.when(F.size("found") > 0, text).otherwise(F.col("text")).alias("text"),
                       F.greatest(F.size("found"), F.lit(0)).alias("n_replaced"))


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the same columns and surrogates in ``text``; ``n_chars`` follows the new text."""
    rows = replaced(docs, key)
    columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return rows.select(*(columns.get(c, F.col(f"carried.`{c}`")).alias(c) for c in docs.columns))


def private_documents(spark: SparkSession, data_dir: str, key: str = "cartwright-demo-key") -> DataFrame:
    """All documents' texts with personal data replaced by surrogates, and how many values were."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replaced(docs, key).select("carried.doc_id", "text", "n_replaced")
