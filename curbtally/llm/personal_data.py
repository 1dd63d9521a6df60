"""Personal data in texts, and the terms around it that give it away.

Email addresses, IP addresses, card numbers and phone numbers are found by pattern. They are the protected
entities. A term anywhere in a text discloses an entity of it if the two occur together far more often than by chance: the
pointwise mutual information of term and entity, as a share of the entity's own information, reaches
`disclosure`. With 1, who reads the term knows the entity. Probabilities come from the whole corpus, and a
pair needs `support` different surroundings, of the entity or of the term, so copies of one text are no
evidence. Such terms become spans too, and `sanitise` replaces all spans by their kind.

Null and empty texts have no spans. Ids must tell rows apart; rows that share an id count as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbtally.llm.frames import free_name, shuffled, written
from curbtally.llm.spans import find_spans, labelled, let, replaced

# A match starts at the first character of a run, or where the match before it ended.
EMAIL = "(?:(?<![A-Za-z0-9._%+-])|\\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++"
IP = "(?:(?<![0-9])|\\G)[0-9]++(?:\\.[0-9]++){3}"
CARD = "[0-9](?:[\\x20-]?[0-9]){15,}+"
PHONE = "\\+[0-9][\\x20().0-9-]+[0-9]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
TERM = "\\p{L}{3,}+"
#: Characters on each side of an entity that tell its surroundings from others. Terms are sought in the whole text.
NEAR = 80


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(found: Column) -> Column:
    """Whether the last digit is the right check digit of the others."""
    digits = F.filter(F.split(F.reverse(_digits(found)), ""), lambda one: one != "")
    doubled = F.transform(digits, lambda one, at: let(one.cast("int") * (1 + at % 2), lambda value: F.when(value > 9, value - 9).otherwise(value)))
    return F.aggregate(doubled, F.lit(0), lambda total, value: total + value) % 10 == 0


def find_personal_data(text: Column) -> dict[str, Column]:
    """Spans of each kind of personal data."""
    size = lambda found: F.length(_digits(found))
    return {
        "email": find_spans(text, EMAIL),
        "ip": find_spans(text, IP, lambda found: found.rlike(f"^{BYTE}(?:\\.{BYTE}){{3}}$")),
        "card": find_spans(text, CARD, lambda found: (size(found) <= 19) & passes_luhn(found)),
        "phone": find_spans(text, PHONE, lambda found: size(found).between(8, 15)),
    }


def _surroundings(text: Column, spans: Column) -> Column:
    """For every entity its value and a code of the text around it."""

    def around(span: Column) -> Column:
        low = F.greatest(span["start"] - NEAR, F.lit(0))
        before, after = F.substring(text, low + 1, span["start"] - low), F.substring(text, span["end"] + 1, F.lit(NEAR))
        return F.struct(span["found"].alias("entity"), F.xxhash64(before, after).alias("context"))

    return F.array_distinct(F.transform(spans, around))


def _words_outside(text: Column, entities: Column) -> Column:
    """Every word of the text that is in no entity, with its place and a code of the words beside it."""
    cut = F.sort_array(F.transform(entities, lambda one: F.struct(one["start"].alias("start"), one["end"].alias("end"), F.lit("").alias("kind"))))
    words = F.regexp_extract_all(replaced(text, cut), F.lit(TERM), F.lit(0))
    beside = lambda every, at: F.xxhash64(F.get(every, at - 1), F.get(every, at + 1))
    return let(words, lambda every: F.transform(every, lambda one, at: F.struct(one.alias("form"), at.alias("at"), beside(every, at).alias("beside"))))


def disclosing_terms(df: DataFrame, found: DataFrame, text: str, disclosure: float, support: int) -> DataFrame:
    """`row` and `forms`: the terms of a row of `found` that give an entity of it away, as they are written there."""
    total = F.lit(float(max(2, found.count())))
    near = found.select("row", "doc_id", F.explode("around").alias("around")).select("row", "doc_id", "around.*")
    entities = near.groupBy("entity").agg(F.countDistinct("doc_id").alias("n_entity"), F.count("*").alias("uses"))
    entities = entities.where((F.col("uses") >= support) & (F.col("n_entity") < total)).drop("uses")
    near = written(near.join(shuffled(entities), "entity"), "repeated-entities")

    words = F.array_distinct(F.regexp_extract_all(F.lower(F.col(text)), F.lit(TERM), F.lit(0)))
    # Counted before they are joined, so every task sends a word once and the join sees each word once.
    terms = df.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    own = found.join(near.select("row").distinct(), "row", "left_semi").select("row", F.explode(_words_outside(F.col("text"), F.col("entities"))).alias("word"))
    own = own.groupBy("row", F.lower("word.form").alias("term")).agg(F.min_by("word.beside", "word.at").alias("beside"), F.collect_set("word.form").alias("forms"))

    # A term in far more documents than the entity can't disclose it, even if it is in all documents of the entity.
    needed = disclosure * F.log(total / F.col("n_entity"))
    pairs = own.join(shuffled(terms), "term").join(shuffled(near), "row").where(F.log(total / F.col("n_term")) >= needed - 1e-9)
    pairs = written(pairs, "terms-with-entities")
    together = pairs.groupBy("entity", "term", "n_entity", "n_term").agg(F.countDistinct("context", "beside").alias("contexts"), F.countDistinct("doc_id").alias("n_both"))
    information = F.log(total * F.col("n_both") / (F.col("n_entity") * F.col("n_term")))
    told = together.where((F.col("contexts") >= support) & (information >= needed)).select("entity", "term")
    return pairs.join(shuffled(told), ["entity", "term"]).groupBy("row").agg(F.array_distinct(F.flatten(F.collect_set("forms"))).alias("forms"))


def personal_data(df: DataFrame, doc_id: str = "doc_id", text: str = "text", disclosure: float = 0.9, support: int = 3) -> DataFrame:
    """`doc_id`, `entities` (spans by kind, then start) and `spans` (those and disclosing terms, by kind, then start)."""
    value = F.coalesce(F.col(text), F.lit(""))
    by_kind = find_personal_data(value)
    every = let(F.concat(*by_kind.values()), lambda spans: _surroundings(value, spans))
    found = df.select(F.col(doc_id).alias("doc_id"), labelled(by_kind, kind_first=True).alias("entities"), every.alias("around"), value.alias("text"))
    # Texts without entities are not needed again.
    found = found.withColumn("text", F.when(F.size("around") > 0, F.col("text"))).withColumn("row", F.monotonically_increasing_id())
    found = written(found, "personal-data")
    terms = disclosing_terms(df, found, text, disclosure, support)
    whole_words = F.concat(F.lit("(?<!\\p{L})(?:"), F.array_join("forms", "|"), F.lit(")(?!\\p{L})"))
    apart = lambda one: ~F.exists("entities", lambda other: (other["start"] < one["end"]) & (one["start"] < other["end"]))
    placed = F.transform(F.filter(find_spans(F.col("text"), whole_words), apart), lambda one: F.struct(one["start"].alias("start"), one["end"].alias("end"), F.lit("term").alias("kind")))
    return found.join(terms, "row", "left").select("doc_id", "entities", F.concat("entities", placed).alias("spans"))


def sanitise(df: DataFrame, doc_id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """`df` with personal data and disclosing terms replaced by their kind in brackets."""
    key, spans = free_name(df, "sanitised_id"), free_name(df, "sanitised_spans")
    found = personal_data(df, doc_id, text, **settings).select(F.col("doc_id").alias(key), F.sort_array("spans").alias(spans)).where(F.size(spans) > 0)
    joined = df.join(found.dropDuplicates([key]), df[doc_id] == F.col(key), "left")
    return joined.withColumn(text, F.when(F.col(spans).isNull(), F.col(text)).otherwise(replaced(F.col(text), F.col(spans)))).select(*df.columns)
