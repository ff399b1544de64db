"""Replacing personal data by keyed surrogates.

Every detected entity gets a replacement of its own kind and format, drawn from
a keyed hash of the entity: the same entity reads the same everywhere, and
nobody without the key can trace it back. Replacements that meet another one,
or an entity that really occurs, are drawn again until all are distinct.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelval.session import cut_lineage

EDGE, END = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# Titles that tell a person's gender.
MALE = ("Mr", "Mister", "Herr", "Monsieur", "Señor", "Sr", "господин")
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Sra", "госпожа")
TITLES = "|".join(sorted(MALE + FEMALE, key=len, reverse=True))
# What can stand before or between name words and isn't a name itself.
PARTICLES = "von|van|zu|zum|zur|der|den|dem|de|del|della|di|da|do|dos|du|la|le|el|al|bin|ibn|ter|ten"
DEGREES = "Dr|Prof|St"
# A capitalised word with inner capitals, apostrophes and hyphens, but without an English 's or 'll at its end.
NAME_WORD = (rf"(?!(?:{TITLES})(?!\p{{L}}))(?:\p{{L}}['’])?\p{{Lu}}[\p{{L}}\p{{M}}]+"
             r"(?:['’-](?!(?:s|d|ll|re|ve)(?!\p{L}))\p{L}[\p{L}\p{M}]*)*")
NAME = rf"(?:\p{{Lu}}(?:\. ?| )|(?:{DEGREES})\.? |(?:{PARTICLES}) )*{NAME_WORD}"
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]*[\p{L}\p{N}]@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "phone": r"(?<![\p{L}\p{N}+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}" + END,
    "address": EDGE + rf"{OCTET}(?:\.{OCTET}){{3}}" + r"(?![\p{L}\p{N}]|\.\d)",
    "card": EDGE + r"\d{4}(?:[ -]?\d{4}){3}" + END,
    "secret": EDGE + r"(?=[0-9A-Fa-f]*\d)[0-9A-Fa-f]{32,64}" + END,
    "person": EDGE + rf"(?:{TITLES})\.? {NAME}(?: {NAME})*" + END,
    # Without a country code: three, three and four digits, or a leading zero and no date.
    "national": (r"(?<![\p{L}\p{N}+])(?:(?:[18][ .-]?)?(?:\(\d{3}\)[ .-]?\d{3}[ .-]?|\d{3}[ .-]\d{3}[ .-])\d{2}[ .-]?\d{2}"
                 r"|(?<!\d[./-])(?!\d\d[./-]\d\d[./-](?:\d{4}|\d\d(?![./-]?\d)))\(?0(?=\d)(?:[ ()./-]{0,2}\d){8,14})") + END,
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# Syllables that names are built from, and the endings of men's and women's names, per script.
SYLLABLES = {"latin": ["ba", "de", "fi", "go", "ka", "le", "mi", "no", "pa", "re", "si", "to", "va", "we", "zi", "lu"],
             "cyrillic": ["ба", "де", "фи", "го", "ка", "ле", "ми", "но", "па", "ре", "си", "то", "ва", "ве", "зи", "лу"]}
ENDINGS = {"latin": ("n", "na"), "cyrillic": ("н", "на")}
# Letters that initials are drawn from.
ALPHABETS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ", "ÀÂÄÇÉÈÊËÎÏÔÖÙÛÜÑ")


def kind_of(entity: Column) -> Column:
    """Which pattern an entity matches; the first one, in the order they are searched."""
    return F.coalesce(*[F.when(entity.rlike(f"^(?:{p})$"), F.lit(kind)) for kind, p in PATTERNS.items()])


def _nibble(digest: Column, i: Column) -> Column:
    """Two hex digits of the digest as a number, wrapping around."""
    return F.conv(F.substring(digest, F.pmod(i * 2, F.lit(62)) + 1, F.lit(2)), 16, 10).cast("int")


def _respell(value: Column, digest: Column) -> Column:
    """``value`` with every digit and letter replaced by another of its sort; the rest stays."""
    def other(c: Column, i: Column) -> Column:
        n = _nibble(digest, i)
        pick = lambda signs: F.substring(F.lit(signs), F.pmod(n, F.lit(len(signs))) + 1, F.lit(1))
        return (F.when(c.rlike("[0-9]"), pick("0123456789"))
                .when(c.rlike("[a-z]"), pick("abcdefghijklmnopqrstuvwxyz"))
                .when(c.rlike("[A-Z]"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
                .when(c.rlike(r"\p{IsCyrillic}") & c.rlike(r"\p{Lu}"), pick("АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ"))
                .when(c.rlike(r"\p{IsCyrillic}"), pick("абвгдежзиклмнопрстуфхцчшэюя"))
                .when(c.rlike(r"\p{Lu}"), pick("ÀÂÄÇÉÈÊËÎÏÔÖÙÛÜÑ"))
                .when(c.rlike(r"\p{L}"), pick("àâäçéèêëîïôöùûüñ"))
                .otherwise(c))
    return F.array_join(F.transform(F.split(value, ""), other), "")


def _digest(key: str, attempt: Column, value: Column) -> Column:
    return F.sha2(F.concat_ws("\x00", F.lit(key), attempt.cast("string"), F.lower(value)), 256)


def _other_initials(letters: Column, key: str) -> Column:
    """Single letters moved along their alphabet by a keyed step, so different initials stay different."""
    old, new = "", ""
    for alphabet in ALPHABETS:
        step = 1 + int(hashlib.sha256(key.encode()).hexdigest(), 16) % (len(alphabet) - 1)
        moved = alphabet[step:] + alphabet[:step]
        old, new = old + alphabet + alphabet.lower(), new + moved + moved.lower()
    return F.translate(letters, old, new)


def _new_word(word: Column, key: str, attempt: Column, female: Column) -> Column:
    """A made-up name in lower case for one name word; it grows by a syllable with every attempt."""
    digest = _digest(key, attempt, word)

    def built(script: str) -> Column:
        syllables = F.array(*map(F.lit, SYLLABLES[script]))
        body = F.transform(F.sequence(F.lit(0), attempt + 3), lambda i: F.element_at(syllables, F.pmod(_nibble(digest, i), F.lit(16)) + 1))
        man, woman = ENDINGS[script]
        return F.concat(F.array_join(body, ""), F.when(female, woman).otherwise(man))

    return F.when(word.rlike(r"\p{IsCyrillic}"), built("cyrillic")).otherwise(built("latin"))


def _pieces(entity: Column) -> Column:
    """A titled name's parts after the title, each with the sign that ends it."""
    return F.split(F.regexp_extract(entity, r"^.*? (.*)$", 1), r"(?<=[ .'’-])")


def _word(piece: Column) -> Column:
    return F.regexp_extract(piece, r"^([\p{L}\p{M}]*)", 1)


def _stays(piece: Column) -> Column:
    return piece.rlike(rf"^(?:\P{{L}}*|(?:{PARTICLES}) |(?:{DEGREES})[. ]|[dl]['’])$")


def name_words(entity: Column) -> Column:
    """The distinct words of a titled name that are replaced, in lower case, without initials."""
    replaced = F.filter(_pieces(entity), lambda piece: ~_stays(piece) & (F.char_length(_word(piece)) > 1))
    return F.array_distinct(F.transform(replaced, lambda piece: F.lower(_word(piece))))


def _name(entity: Column, key: str, attempts: Column | None) -> Column:
    """The entity's title with new names of the same gender and script.

    Every name word is replaced by itself, so a surname reads the same with and
    without a first name. ``attempts`` maps words whose first draws collided to
    the attempt that didn't. Initials stay initials; particles and degrees stay.
    """
    female = F.regexp_extract(entity, r"^([^. ]+)", 1).isin(*FEMALE)

    def other(piece: Column) -> Column:
        word = _word(piece)
        attempt = F.lit(0) if attempts is None else F.coalesce(F.try_element_at(attempts, F.lower(word)), F.lit(0))
        new = _new_word(word, key, attempt, female)
        cased = (F.when(F.char_length(word) == 1, _other_initials(word, key)).when(word == F.upper(word), F.upper(new))
                 .when(word == F.lower(word), new).otherwise(F.initcap(new)))
        return F.when(_stays(piece), piece).otherwise(F.concat(cased, F.substr(piece, F.char_length(word) + 1)))

    return F.concat(F.regexp_extract(entity, r"^(.*? )", 1), F.array_join(F.transform(_pieces(entity), other), ""))


def surrogate(entity: Column, key: str, attempt: int = 0, attempts: Column | None = None) -> Column:
    """The replacement of an entity: same kind, length, letter case and punctuation.

    Mail addresses keep their last label, phone numbers their country code or leading zero,
    network addresses stay within range and names keep title, gender and script.
    Names are drawn word by word, with the ``attempts`` of single words.
    """
    digest = _digest(key, F.lit(attempt), entity)
    kind = kind_of(entity)
    head = F.regexp_extract(entity, r"^(\+\d{1,3}|\(?0|[18](?=\D))", 1)
    tail = F.regexp_extract(entity, r"(\.\p{L}+)$", 1)
    other_hex = F.substr(digest, F.lit(1), F.char_length(entity))
    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (
        F.pmod(_nibble(digest, i), F.lit(254)) + 1).cast("string")), ".")
    return (F.when(kind.isin("phone", "national"), F.concat(head, _respell(F.substr(entity, F.char_length(head) + 1), digest)))
            .when(kind == "email", F.concat(_respell(F.substr(entity, F.lit(1), F.char_length(entity) - F.char_length(
                tail)), digest), tail))
            .when(kind == "address", octets)
            .when(kind == "secret", F.when(F.upper(entity) == entity, F.upper(other_hex)).otherwise(other_hex))
            .when(kind == "person", _name(entity, key, attempts))
            .otherwise(_respell(entity, digest)))


def redraws(entities: DataFrame, key: str) -> DataFrame:
    """(entity, surrogate) for the entities whose first replacement can't stay, with a distinct one.

    ``entities`` has one row per distinct ``entity``. Names are settled word by
    word, so a redrawn surname changes in every name that holds it.
    """
    is_name = F.coalesce(kind_of(F.col("entity")) == "person", F.lit(False))
    kinds = cut_lineage(entities.select("entity", is_name.alias("is_name")))
    words = kinds.where("is_name").select("entity", F.explode(name_words(F.col("entity"))).alias("word"))
    drawn = kinds.where("NOT is_name").select("entity", F.lit(False).alias("is_word")).unionByName(
        words.select(F.col("word").alias("entity"), F.lit(True).alias("is_word")).distinct())
    again = cut_lineage(_settled_redraws(cut_lineage(drawn), key))
    attempts = (words.join(again.where("is_word").select(F.col("entity").alias("word"), "attempt"), "word").groupBy("entity")
                .agg(F.map_from_entries(F.collect_list(F.struct("word", "attempt"))).alias("attempts")))
    names = attempts.select("entity", surrogate(F.col("entity"), key, attempts=F.col("attempts")).alias("surrogate"))
    return again.where("NOT is_word").select("entity", "surrogate").unionByName(names)


def _settled_redraws(entities: DataFrame, key: str) -> DataFrame:
    """The rows of ``entities`` (entities and single name words) that were redrawn, with attempt and surrogate.

    Of rows that share a replacement, the first in order keeps it; one that
    really occurs is never used. Each round redraws only the colliding ones.
    """
    entity, is_word = F.col("entity"), F.col("is_word")

    def draw(rows: DataFrame, attempt: int) -> DataFrame:
        new = F.when(is_word, _new_word(entity, key, F.lit(attempt), F.lit(False))).otherwise(surrogate(entity, key, attempt))
        return cut_lineage(rows.select("entity", "is_word", F.lit(attempt).alias("attempt"), new.alias("surrogate")))

    # Words are drawn with a man's ending; one that occurs with a woman's is taken as well.
    occurring = entities.select(F.when(is_word, F.regexp_replace(entity, "(?<=n)a$|(?<=н)а$", "")).otherwise(entity).alias("surrogate"))
    draws = draw(entities, 0)
    settled, pending, attempt = draws.limit(0), draws, 0
    while True:
        taken = pending.join(occurring, "surrogate", "left_semi")
        if attempt:
            taken = taken.unionByName(pending.join(draws.select("surrogate"), "surrogate", "left_semi"))
            taken = taken.unionByName(pending.join(settled.select("surrogate"), "surrogate", "left_semi"))
        shared = (pending.groupBy("surrogate").agg(F.count("*").alias("n"), F.min("entity").alias("first")).where("n > 1"))
        losers = pending.join(shared, "surrogate").where("entity != first").select(pending.columns)
        again = cut_lineage(taken.select(pending.columns).unionByName(losers).select("entity", "is_word").distinct())
        if attempt:
            settled = cut_lineage(settled.unionByName(pending.join(again, "entity", "left_anti")))
        if again.isEmpty():
            return settled
        attempt += 1
        pending = draw(again, attempt)


def replace_entities(docs: DataFrame, key: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every detected entity replaced, and ``n_replaced``.

    The same entity has one replacement in all documents, whatever its letter
    case; different entities never share one. Texts without entities, empty and
    null texts are returned unchanged. Rows may repeat.
    """
    body = F.col(text)
    entities = F.when(body.rlike("[0-9@]") | body.rlike(f"(?:{TITLES})"), F.regexp_extract_all(body, F.lit(ANY), F.lit(0)))
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(entities, F.array().cast("array<string>")).alias("found"))
    found = cut_lineage(rows.select(F.explode("found").alias("entity")).distinct())
    special = cut_lineage(redraws(found, key).select("entity", "surrogate"))
    plain = lambda e: surrogate(e, key)
    if special.isEmpty():
        new = F.transform("found", plain)
    else:
        holds = (docs.select(F.col(id_col).alias("id"), F.explode(entities).alias("entity")).distinct().join(special, "entity")
                 .groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("special")))
        rows = rows.join(cut_lineage(holds), F.col("doc")[id_col].eqNullSafe(F.col("id")), "left")
        new = F.transform("found", lambda e: F.coalesce(F.try_element_at("special", e), plain(e)))
    gaps = F.split(F.col("doc")[text], ANY, -1)
    spliced = F.array_join(F.transform(gaps, lambda gap, i: F.concat(gap, F.coalesce(F.get("new", i), F.lit("")))), "")
    changed = rows.withColumn("new", new).withColumn("text", F.when(F.size("found") > 0, spliced).otherwise(F.col("doc")[text]))
    columns = [F.col("text").alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns if c != "n_replaced"]
    return changed.select(*columns, F.size("found").cast("long").alias("n_replaced"))
