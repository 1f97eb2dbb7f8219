r"""Personal data replaced by surrogates that look alike, in DataFrame functions only.

E-mail addresses, IPv4 addresses, card, phone and social security numbers, access keys and names after a
title are found by one pattern. Each distinct one gets a replacement drawn from a keyed hash:

- of its own type and format: digits for digits, letters for letters of the same case and script, the same
  separators, the same title, and for names an ending that fits the title's gender;
- the same everywhere, also for another spelling of the same number or address;
- shared with no other, and equal to nothing found in the corpus. Proposals are checked against each other
  and against the originals, and those that collide are drawn again until none is left.

Only documents that hold personal data are shuffled; the others pass by.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.session import cut_lineage
from shardline.sources.tables import read_table

DEFAULT_KEY = "change me"

_TITLES = {"m": "Mr|Herr|Monsieur|Señor|Sr|Господин|г-н", "f": "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|г-жа"}
_KEY_WORDS = ("token", "secret", "key", "password")  # in any case
_PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z0-9-]{2,63}",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "phone": r"(?<!\d)\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<!\d)(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<!\d)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)",
    "key": rf"\bAKIA[0-9A-Z]{{16}}\b|(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]{{16}})(?<=(?i:{'|'.join(_KEY_WORDS)})[\"']?\s{{0,2}}[=:]\s{{0,2}}[\"']?)[A-Za-z0-9_-]{{16,}}+",
    "name": rf"\b(?:{_TITLES['m']}|{_TITLES['f']})\.? \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?",
}
ENTITY = "(?:" + "|".join(_PATTERNS.values()) + ")"

_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "абвгдежзиклмнопрстуфхцчшэюя", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ")
_SYLLABLES = {"latin": ("ba be bo da de do fa fe fi ga ka ke ko la le li lo ma me mi mo na ne ni no ra re ri ro sa ta va", "n", "na"),
              "cyrillic": ("ба бе бо да де до фа фе фи га ка ке ко ла ле ли ло ма ме ми мо на не ни но ра ре ри ро са та ва", "н", "на")}


def _may_hold(text: Column) -> Column:
    """A quick test that most texts fail: every type has a digit, an @, a key's sign or a title."""
    signs = [F.contains(text, F.lit(sign)) for sign in dict.fromkeys([*_TITLES["m"].split("|"), *_TITLES["f"].split("|"), "AKIA"])]
    words = [F.contains(F.lower(text), F.lit(word)) for word in _KEY_WORDS]
    return reduce(or_, [*signs, *words], text.rlike("[0-9@]"))


def _kind(entity: Column) -> Column:
    found = F.lit("name")
    for name, pattern in reversed(list(_PATTERNS.items())[:-1]):
        # Without the text around it, a key is what is left over of the other types.
        whole = r"[A-Za-z0-9_-]{16,}" if name == "key" else pattern
        found = F.when(entity.rlike(f"^(?:{whole})$"), name).otherwise(found)
    return found


def _canonical(kind: Column, entity: Column) -> Column:
    """What different spellings of one entity have in common."""
    return F.when(kind == "email", F.lower(entity)).when(kind.isin("phone", "card", "ssn"), F.regexp_replace(entity, r"\D", "")).otherwise(entity)


def _draw(seed: Column, at: Column | int, below: int) -> Column:
    """The number below `below` that the hex digits of a seed give for a place; places repeat after 60."""
    place = F.lit(at) if isinstance(at, int) else at
    return F.conv(F.substring(seed, (2 * F.pmod(place, F.lit(60)) + 1).cast("int"), F.lit(4)), 16, 10).cast("int") % below


def _like(text: Column, seed: Column, keep: int = 0) -> Column:
    """Each letter or digit replaced by another of its alphabet; `keep` characters in front stay."""

    def replaced(char: Column, at: Column) -> Column:
        out = char
        for letters in _ALPHABETS:
            out = F.when(char.between(letters[0], letters[-1]), F.substring(F.lit(letters), _draw(seed, at, len(letters)) + 1, F.lit(1))).otherwise(out)
        return F.when(at < keep, char).otherwise(out)

    return F.array_join(F.transform(F.split(text, ""), replaced), "")


def _name(word: Column, seed: Column, feminine: Column) -> Column:
    """A pronounceable name in the word's script, with an ending for its gender."""

    def build(script: str) -> Column:
        syllables, masculine_end, feminine_end = _SYLLABLES[script]
        table = F.split(F.lit(syllables), " ")
        return F.concat(F.initcap(F.concat(*[F.element_at(table, _draw(seed, 2 * k, 32) + 1) for k in range(4)])), F.when(feminine, feminine_end).otherwise(masculine_end))

    return F.when(word.rlike(r"\p{IsCyrillic}"), build("cyrillic")).otherwise(build("latin"))


def propose(key: str) -> Column:
    """A surrogate for the columns kind, canonical and attempt.

    Formats with few letters or digits have few surrogates. From the third attempt on, each adds one more letter or
    digit, so that the choice can't run out.
    """
    canonical, attempt = F.col("canonical"), F.col("attempt").cast("string")

    def seed(*parts: Column) -> Column:
        return F.sha2(F.concat_ws("\0", F.lit(key), F.col("kind"), *parts), 512)

    own = seed(canonical, attempt)
    domain = F.regexp_extract(canonical, r"@(.*)\.[^.]*$", 1)
    extra = F.greatest(F.col("attempt") - 1, F.lit(0))
    letters, digits = [_like(F.repeat(F.lit(sample), extra), seed(canonical, attempt, F.lit("more"))) for sample in ("a", "0")]
    email = F.concat(_like(F.substring_index(canonical, "@", 1), own), letters, F.lit("@"), _like(domain, seed(domain)), F.lit(".example"))
    ip = F.concat_ws(".", *[(_draw(own, 2 * k, 254) + 1).cast("string") for k in range(4)])
    words = F.split(canonical, " ")
    feminine = canonical.rlike(f"^(?:{_TITLES['f']})\\b")
    name = F.concat_ws(" ", F.element_at(words, 1), F.array_join(F.transform(F.slice(words, 2, 2), lambda w: _name(w, seed(w, attempt), feminine)), " "))
    return F.when(F.col("kind") == "email", email).when(F.col("kind") == "ip", ip).when(F.col("kind") == "name", F.concat(name, letters)) \
        .when(F.col("kind") == "phone", F.concat(_like(canonical, own, 2), digits)).when(F.col("kind") == "card", F.concat(_like(canonical, own, 1), digits)) \
        .when(F.col("kind") == "ssn", F.concat(_like(canonical, own), digits)).when(canonical.startswith("AKIA"), F.concat(_like(canonical, own, 4), letters)) \
        .when(canonical.rlike("^[0-9a-f]+$"), F.concat(F.substring(own, F.lit(1), F.length(canonical)), digits)).otherwise(F.concat(_like(canonical, own), letters))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """kind, canonical and surrogate for each distinct canonical entity, no surrogate twice nor equal to an original."""
    originals = cut_lineage(entities.select("kind", "canonical").distinct())
    pending, settled = originals.withColumn("attempt", F.lit(0)), None
    while settled is None or not pending.isEmpty():
        proposed = cut_lineage(pending.withColumn("surrogate", propose(key)))
        taken = originals.select("kind", F.col("canonical").alias("surrogate"))
        if settled is not None:
            taken = taken.union(settled.select("kind", "surrogate"))
        free = proposed.join(taken.distinct(), ["kind", "surrogate"], "left_anti").groupBy("kind", "surrogate").agg(F.min("canonical").alias("canonical"))
        fresh = free.select("kind", "canonical", "surrogate")
        settled = cut_lineage(fresh if settled is None else settled.union(fresh))
        pending = proposed.select("kind", "canonical", "attempt").join(settled, ["kind", "canonical"], "left_anti").withColumn("attempt", F.col("attempt") + 1)
    return settled


def _as_spelled(entity: Column, surrogate: Column) -> Column:
    """The digits of a surrogate, between the separators of an entity's spelling; any more follow."""
    spelled = F.array_join(F.transform(F.split(entity, ""), lambda c, at: F.when(c.between("0", "9"), F.substring(
        surrogate, F.length(F.regexp_replace(F.substring(entity, F.lit(1), at + 1), r"\D", "")), F.lit(1))).otherwise(c)), "")
    return F.concat(spelled, F.substring(surrogate, F.length(F.regexp_replace(entity, r"\D", "")) + 1, F.length(surrogate)))


def replace_personal_data(docs: DataFrame, key: str = DEFAULT_KEY) -> DataFrame:
    """`docs` with its columns, the personal data in `text` replaced, and n_entities, how many
    mentions were, which takes the place of a column of that name.

    Other columns aren't looked at. Null texts stay null. Surrogates depend on `key`; keep it secret, or
    they can be found by trial.
    """
    text = F.col("row").getField("text")
    mentions = F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))
    holds = F.coalesce(_may_hold(text) & text.rlike(ENTITY), F.lit(False))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    within = rows.where(holds).withColumn("text_key", F.sha2(text, 256))
    found = cut_lineage(within.select("text_key", F.explode(F.array_distinct(mentions)).alias("entity")).distinct())
    spelled = found.select("entity").distinct().withColumn("kind", _kind(F.col("entity"))).withColumn("canonical", _canonical(F.col("kind"), F.col("entity")))
    surrogates = spelled.join(assign_surrogates(spelled, key), ["kind", "canonical"]).select("entity", F.when(
        F.col("kind").isin("phone", "card", "ssn"), _as_spelled(F.col("entity"), F.col("surrogate"))).otherwise(F.col("surrogate")).alias("surrogate"))
    tables = found.join(surrogates, "entity").groupBy("text_key").agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("surrogates"))
    between = F.split(text, ENTITY, -1)
    renewed = F.concat(F.element_at(between, 1), F.array_join(F.zip_with(F.slice(between, F.lit(2), F.size(between)), mentions, lambda rest, entity: F.concat(
        F.element_at(F.col("surrogates"), entity), rest)), ""))
    replaced = within.join(tables, "text_key").select(F.col("row").withField("text", renewed).alias("row"), F.size(mentions).cast("long").alias("n_entities"))
    every = replaced.union(rows.where(~holds).select("row", F.lit(0).cast("long")))
    return every.select(*[F.col("row").getField(name).alias(name) for name in docs.columns if name != "n_entities"], "n_entities")


def documents_without_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with surrogates in place of personal data."""
    return replace_personal_data(read_table(spark, base_dir, "documents").select("doc_id", "text"))


def mask_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The same documents with surrogates in place of personal data; `base_dir` isn't needed."""
    masked = replace_personal_data(docs.drop("n_entities"))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(F.col("n_entities") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return masked.drop("n_entities")
