"""License notices in documents, found by diagonal voting.

Every run of three words of a document is joined to the places where license
templates have the same run.  Hits with the same offset between document and
template lie on one diagonal; a copied notice gives many hits on one diagonal,
or on a few neighbouring ones where words were added or left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm import words as w

GRAM = 3

#: Short phrases that name a license: every exact occurrence counts.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}

#: Opening passages of public license notices, matched approximately.
NOTICES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files the software to deal in the software without restriction",
    "apache-2": "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that "
           "the following conditions are met",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
           "public license as published by the free software foundation",
    "lgpl": "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser "
            "general public license as published by the free software foundation",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "epl": "this program and the accompanying materials are made available under the terms of the eclipse public license",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "reserved": "all rights reserved",
} | {
    f"cc-by{short}": f"this work is licensed under a creative commons attribution{terms}" for short, terms in {
        "": "", "-sa": " sharealike", "-nd": " noderivatives", "-nc": " noncommercial", "-nc-sa": " noncommercial sharealike",
        "-nc-nd": " noncommercial noderivatives"}.items()
}

#: Lower-cased letters, digits and all bytes of other scripts belong to words.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_LETTERS = np.array([48 <= b <= 57 or 97 <= b <= 122 or b > 127 for b in range(256)])


def _grams(text: str) -> list[str]:
    parts = text.split()
    return [" ".join(parts[i:i + GRAM]) for i in range(len(parts) - GRAM + 1)]


def templates() -> list[tuple[str, str, int, int, str]]:
    """Rows (template, label, its number of runs, position, run) of all phrases and notices."""
    return [(f"{kind}:{label}", label, len(_grams(text)), i, gram)
            for kind, texts in (("phrase", PHRASES), ("notice", NOTICES))
            for label, text in texts.items() for i, gram in enumerate(_grams(text))]


def _hash_texts(texts: list[str]) -> np.ndarray:
    found = []
    for _, _, data, offsets in w.chunks(pa.array(texts)):
        found.append(w.split_words(data, offsets, _LETTERS))
    return np.concatenate([x.windows(x.hashes(), GRAM)[1] for x in found])


def _document_grams(known: np.ndarray):
    """Per document its word count and the runs whose hash some template has; others cannot join."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in w.chunks(batch.column(1)):
                found = w.split_words(_FOLD[data], offsets, _LETTERS)
                begin, hashes = found.windows(found.hashes(), GRAM)
                at = begin[np.isin(hashes, known)]
                owner = np.searchsorted(found.first, at, "right") - 1
                grams = []
                for i in at.tolist():
                    # Words are told apart by any other character, so they are cut out one by one.
                    grams.append(b" ".join(found.data[found.starts[j]:found.ends[j]].tobytes() for j in range(i, i + GRAM)).decode())
                hits = pa.StructArray.from_arrays(
                    [pa.array(at - found.first[owner], pa.int64()), pa.array(grams, pa.string())], ["at", "gram"])
                ends = np.searchsorted(at, found.first).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(np.diff(found.first), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends), hits)], ["doc_id", "n_words", "hits"])
    return run


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_cover: float = 0.6,
                  max_shift: int = 4) -> DataFrame:
    """Per document: doc_id, n_words and ``spans`` of (start, end, label, phrase, cover), words from 0.

    A phrase span is an exact occurrence.  A notice span joins hits on
    diagonals at most ``max_shift`` words apart and is kept if it holds
    ``min_cover`` of the notice's runs, each once and in order.  Of notices
    that overlap, the one that holds most runs is kept.  A null text has no words, repeated
    rows stay repeated, other columns are ignored.
    """
    spark = docs.sparkSession
    rows = templates()
    known = np.unique(_hash_texts([r[4] for r in rows]))
    grams = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))).mapInArrow(
        _document_grams(known), f"doc_id {docs.schema[id_col].dataType.simpleString()}, n_words long, "
        "hits array<struct<at:long,gram:string>>").withColumn("row", F.monotonically_increasing_id()).checkpoint()

    places = spark.createDataFrame(rows, "template string, label string, runs int, position int, gram string")
    votes = grams.select("row", F.explode("hits").alias("hit")).select("row", "hit.*").join(
        F.broadcast(places), "gram").withColumn("diagonal", F.col("at") - F.col("position"))
    lines = votes.groupBy("row", "template", "label", "runs", "diagonal").agg(F.collect_set("position").alias("positions"))
    # Neighbouring diagonals of one notice become one span; a phrase has to hold all its runs on one diagonal.
    phrase = F.col("template").startswith("phrase")
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    step = phrase | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > max_shift, F.lit(True))
    merged = lines.withColumn("step", step.cast("int")).withColumn("part", F.sum("step").over(along)).withColumn(
        "position", F.explode("positions"))
    # A span is compared with its template: each run counts once, and only if it follows those before it.
    span = ["row", "template", "label", "runs", "part"]
    compared = merged.groupBy(*span, "position").agg((F.min("diagonal") + F.col("position")).alias("at")).groupBy(*span).agg(
        F.array_sort(F.collect_list(F.struct("position", "at"))).alias("hits"), F.min("at").alias("start"),
        (F.max("at") + GRAM).alias("end"))
    in_order = F.aggregate("hits", F.struct(F.lit(-1).cast("long").alias("last"), F.lit(0).alias("n")), lambda s, x: F.when(
        x["at"] > s["last"], F.struct(x["at"].alias("last"), (s["n"] + 1).alias("n"))).otherwise(s))["n"]
    spans = compared.withColumn("held", in_order).withColumn("cover", F.col("held") / F.col("runs")).where(
        F.col("cover") >= F.when(phrase, 1.0).otherwise(min_cover))
    # Notices that share their opening overlap: the words that follow decide which one it is.
    in_text = Window.partitionBy("row", phrase).orderBy("start", "end", "template")
    apart = F.coalesce(F.col("start") >= F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    spans = spans.withColumn("apart", (phrase | apart).cast("int")).withColumn("place", F.sum("apart").over(in_text))
    best = Window.partitionBy("row", phrase, "place").orderBy(F.desc("held"), F.desc("cover"), "template")
    kept = spans.withColumn("rank", F.row_number().over(best)).where("rank = 1").groupBy("row").agg(F.sort_array(
        F.collect_list(F.struct("start", "end", "label", phrase.alias("phrase"), "cover"))).alias("spans"))
    return grams.join(kept, "row", "left").select("doc_id", "n_words", F.coalesce(
        "spans", F.array().cast(kept.schema["spans"].dataType)).alias("spans"))


def labels(spans: Column) -> Column:
    """The distinct labels of spans, sorted and comma-joined."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda x: x["label"]))), ",")
