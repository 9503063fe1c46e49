"""Find licence notices by the places of their rarest words.

Every text keeps the places of the words that licence passages are made of. Over the whole corpus,
these words get their rarity, and each passage is filed under the rarest word of its key phrase. A text
is held against a passage only if it has that word. The words' places, less their places in the phrase,
are then intersected: what remains is where the whole phrase stands. Everything is DataFrame functions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcover.llm.texts import filled
from gridcover.session import cut_lineage

#: Words are runs of letters and digits, in any script, of texts in lower case.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a licence wherever they stand.
NAMES = (("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc"))
#: Licences, passages of their notices, and the key phrase that must stand there word for word.
PASSAGES = (
    ("agpl-3", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("gpl-2", "under the terms of the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
     "permission to use copy modify and or distribute this software"),
    ("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted free of charge to any person"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "free and unencumbered software released into the public domain"),
)
WORDS = sorted({w for _, *texts in (*NAMES, *PASSAGES) for t in texts for w in t.split()})


def licence_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each row's doc_id, n_words, and hits: the places and words of all its licence words."""
    # The Kelvin sign is the one letter outside ASCII whose lower case is in it; another letter stands in.
    lowered = F.lower(F.replace(filled(docs, text), F.lit("K"), F.lit("Å")))
    words = docs.select("doc_id", F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)).alias("words"))
    place = lambda w, i: F.when(w.isin(WORDS), F.struct(i.alias("at"), w.alias("word")))
    return words.select("doc_id", F.size("words").cast("long").alias("n_words"),
                        F.array_compact(F.transform("words", place)).alias("hits"))


def word_rarity(hits: DataFrame) -> dict[str, float]:
    """Log of all texts over those that hold the word, for each licence word."""
    each = hits.select(F.explode(F.array_distinct("hits.word")).alias("word"))
    # At most a row for each licence word.
    holders = {r.word: r["count"] for r in each.groupBy("word").count().collect()}
    total = hits.count()
    return {w: math.log((total + 1) / (holders.get(w, 0) + 0.5)) for w in WORDS}


def phrase_places(phrase: str, rarity: dict[str, float]) -> Column:
    """Where ``phrase`` begins in a text, by its ``hits``; an empty array without its rarest word."""
    words = phrase.split()
    order = sorted(range(len(words)), key=lambda i: -rarity[words[i]])

    def starts(i: int) -> Column:
        return F.transform(F.filter("hits", lambda h: h["word"] == words[i]), lambda h: h["at"] - i)

    return F.when(F.array_contains("rare", words[order[0]]), reduce(F.array_intersect, map(starts, order))).otherwise(
        F.array().cast("array<int>"))


def passage_share(passage: str, key: str, place: Column, rarity: dict[str, float]) -> Column:
    """How much of ``passage``, weighed by rarity, stands around its key phrase at ``place``."""
    words = passage.split()
    before = len(passage[:passage.index(key)].split())
    weights = [rarity[w] for w in words]
    listed, weighed = F.array(*map(F.lit, words)), F.array(*(F.lit(w / sum(weights)) for w in weights))

    def add(total: Column, hit: Column) -> Column:
        i = hit["at"] - place + before
        return total + F.when(F.get(listed, i) == hit["word"], F.get(weighed, i)).otherwise(0.0)

    return F.when(place.isNotNull(), F.least(F.aggregate("hits", F.lit(0.0), add), F.lit(1.0)))


def license_notices(docs: DataFrame, text: str = "text") -> DataFrame:
    """Licence notices of each row of ``docs``.

    Returns doc_id, n_words, n_base (places where a phrase of ``NAMES`` stands), first_word and
    last_word (the first and last of these places, in words from 0), base_labels (licences named there),
    labels (those of ``PASSAGES`` too), score (the greatest share of a passage around its key phrase) and
    notices (label, place of the first key phrase and share of each passage found).

    A null or empty text has no words and no licence; repeated rows are scanned each on its own; a null
    id stays null; no rows give no rows; other columns are ignored.
    """
    found = cut_lineage(licence_words(docs, text), "licence-words")
    rarity = word_rarity(found)
    rarest = lambda phrase: max(phrase.split(), key=rarity.get)
    index = sorted({rarest(phrase) for phrase in [*(p for _, p in NAMES), *(k for _, _, k in PASSAGES)]})
    looked_up = found.withColumn("rare", F.array_intersect("hits.word", F.array(*map(F.lit, index))))
    named = [phrase_places(phrase, rarity) for _, phrase in NAMES]
    keys = [F.array_min(phrase_places(key, rarity)) for _, _, key in PASSAGES]
    placed = looked_up.select("doc_id", "n_words", "hits", F.array(*named).alias("named"), F.array(*keys).alias("keys"))
    notices = F.array(*(F.struct(
        F.lit(label).alias("label"), F.col("keys")[i].alias("at"), passage_share(passage, key, F.col("keys")[i], rarity).alias("share"))
        for i, (label, passage, key) in enumerate(PASSAGES)))
    judged = placed.select(
        "doc_id", "n_words", F.flatten("named").alias("places"),
        F.array_compact(F.array(*(F.when(F.size(F.col("named")[i]) > 0, label) for i, (label, _) in enumerate(NAMES)))).alias("base"),
        F.when(F.exists("keys", lambda k: k.isNotNull()), F.filter(notices, lambda n: n["at"].isNotNull())).alias("notices"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    none = F.array().cast("array<struct<label: string, at: int, share: double>>")
    return judged.withColumn("notices", F.coalesce("notices", none)).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        joined(F.col("base")).alias("base_labels"), joined(F.concat("base", "notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.share"), F.lit(0.0)).alias("score"), "notices")
