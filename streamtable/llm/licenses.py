"""Licences of files, from notices in their text or from the folders above them.

Sentences that name a licence, wrapped over lines or not, are compared with templates by the cosine of their
TF-IDF vectors.  Word weights come from the document frequencies of the whole
corpus.  A file without a notice takes the licence of the nearest folder above
it that holds a licence file, such as LICENSE or COPYING, found by joining on the
paths of its ancestors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtable.llm.tables import stored

#: Licence and text of a usual notice, file header, title or first clause.  A licence may have several.  Words between
#: asterisks name the licence: a sentence without them is about another one.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the *Apache* License, Version *2.0*"),
    ("Apache-2.0", "You may not use this file except in compliance with the License"),
    ("MIT", "Released under the *MIT* License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD-2-Clause", "Licensed under the *BSD* *2-Clause* License"),
    ("BSD-3-Clause", "Licensed under the *BSD* *3-Clause* License"),
    ("GPL-2.0", "This work is licensed under the *GNU General* Public License, version *2*"),
    ("GPL-3.0", "This work is licensed under the *GNU General* Public License, version *3*"),
    ("LGPL-2.1", "This work is licensed under the *GNU Lesser* General Public License, version *2.1*"),
    ("LGPL-3.0", "This work is licensed under the *GNU Lesser* General Public License, version *3*"),
    ("AGPL-3.0", "This work is licensed under the *GNU Affero* General Public License, version *3*"),
    ("GFDL-1.3", "This work is licensed under the *GNU* Free *Documentation* License, version *1.3*"),
    ("MPL-1.1", "The contents of this file are subject to the *Mozilla* Public License Version *1.1*"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the *Mozilla* Public License, v. *2.0*"),
    ("EPL-1.0", "Licensed under the *Eclipse* Public License, version *1.0*"),
    ("EPL-2.0", "Licensed under the *Eclipse* Public License, version *2.0*"),
    ("EPL-2.0", "Licensed under the *Eclipse* Public License, version *2*"),
    ("EUPL-1.2", "Licensed under the *European Union* Public Licence, version *1.2*"),
    ("CDDL-1.0", "Licensed under the Common *Development* and *Distribution* License, version *1.0*"),
    ("Artistic-2.0", "Licensed under the *Artistic* License, Version *2.0*"),
    ("BSL-1.0", "Distributed under the *Boost* Software License, Version *1.0*"),
    ("OFL-1.1", "This Font Software is licensed under the SIL *Open Font* License, Version *1.1*"),
    ("ISC", "Released under the *ISC* License"),
    ("Zlib", "Released under the *Zlib* License"),
    ("PostgreSQL", "Released under the *PostgreSQL* License"),
    ("PSF-2.0", "Licensed under the *Python* Software Foundation License Version *2*"),
    ("WTFPL", "Licensed under the *WTFPL* license"),
    ("CC0-1.0", "Released into the public domain under *CC0* *1.0*"),
    ("CC-BY-4.0", "Licensed under *CC BY 4.0*"),
    ("CC-BY-SA-4.0", "Licensed under *CC BY-SA 4.0*"),
    ("CC-BY-ND-4.0", "Licensed under *CC BY-ND 4.0*"),
    ("CC-BY-NC-4.0", "Licensed under *CC BY-NC 4.0*"),
    ("CC-BY-NC-SA-4.0", "Licensed under *CC BY-NC-SA 4.0*"),
    ("CC-BY-NC-ND-4.0", "Licensed under *CC BY-NC-ND 4.0*"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    # Headers of source files.
    ("Apache-2.0", "Licensed under the *Apache* License, Version *2.0* (the License); "
                   "you may not use this file except in compliance with the License"),
    *((f"{short}GPL-{version}", f"This {work} is free software: you can redistribute it and/or modify it under the terms of the "
       f"*GNU {name}* Public License as published by the Free Software Foundation, either version *{version.removesuffix('.0')}* "
       "of the License, or (at your option) any later version")
      for short, name, version in [("", "General", "2.0"), ("", "General", "3.0"), ("L", "Library General", "2.0"),
                                   ("L", "Lesser General", "2.1"),
                                   ("L", "Lesser General", "3.0"),
                                   ("A", "Affero General", "3.0")]
      for work in ("program", "library")),
    # Titles of licence texts.
    ("Apache-2.0", "*Apache* License Version *2.0*, January 2004 http://www.apache.org/licenses/"),
    ("GPL-2.0", "*GNU General* Public License Version *2*, June 1991"),
    ("GPL-3.0", "*GNU General* Public License Version *3*, 29 June 2007"),
    ("LGPL-2.0", "*GNU Library* General Public License Version *2*, June 1991"),
    ("LGPL-2.1", "*GNU Lesser* General Public License Version *2.1*, February 1999"),
    ("LGPL-3.0", "*GNU Lesser* General Public License Version *3*, 29 June 2007"),
    ("AGPL-3.0", "*GNU Affero* General Public License Version *3*, 19 November 2007"),
    ("GFDL-1.3", "*GNU* Free *Documentation* License Version *1.3*, 3 November 2008"),
    ("MPL-1.1", "*Mozilla* Public License Version *1.1*"),
    ("MPL-2.0", "*Mozilla* Public License Version *2.0*"),
    ("EPL-1.0", "*Eclipse* Public License - v *1.0*"),
    ("EPL-2.0", "*Eclipse* Public License - v *2.0*"),
    ("BSL-1.0", "*Boost* Software License - Version *1.0* - August 17th, 2003"),
    ("PSF-2.0", "*Python* Software Foundation License Version *2*"),
    ("CC0-1.0", "*CC0 1.0* Universal"),
    ("CC-BY-4.0", "Creative Commons *Attribution 4.0* International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons *Attribution-ShareAlike 4.0* International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons *Attribution-NonCommercial 4.0* International Public License"),
    # Clauses of licence texts that often stand without a title.
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the Software), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
            "to permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    *((name, "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
             "the following conditions are met") for name in ("BSD-2-Clause", "BSD-3-Clause")),
    ("BSD-3-Clause", "*Neither* the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
             "alter it and redistribute it freely, subject to the following restrictions"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
                "and accompanying documentation covered by this license (the Software) to use, reproduce, display, distribute, "
                "execute, and transmit the Software, and to prepare derivative works of the Software, and to permit "
                "third-parties to whom the Software is furnished to do so, all subject to the following"),
]
#: Every template has one of these; sentences without one are no notices.
MARKS = r"(?i)licen[cs]e|permission|redistribution|public domain|creative commons|\bcc0\b"
BETWEEN_WORDS = r"[^a-z0-9.\-]+|[.\-]+(?=[^a-z0-9]|$)"
#: A notice may fill a line among others, or run on over several lines of a paragraph.
BETWEEN_LINES = r"(?<=[.!?;])\s+(?![\s\d])|[\r\n]+"
BETWEEN_SENTENCES = r"(?<=[.!?])\s+(?![\s\d])|\n[^\p{L}\p{N}\n]*\n"
#: Names such as LICENSE, LICENSE.txt, LICENSE-MIT, MIT-LICENSE, COPYING.LESSER and UNLICENSE.
LICENCE_FILE = r"(?i)(^|/)([a-z0-9.]+-)?(un)?(licen[cs]e|copying)([-_.](apache|mit|bsd|[al]?gpl|mpl|lesser|lib|txt|md|rst|html?|v?[0-9]+))*$"


def word_counts(texts: DataFrame, *keys: str) -> DataFrame:
    """``keys, word, n`` for the words of column ``text``."""
    words = F.explode(F.split(F.lower("text"), BETWEEN_WORDS)).alias("word")
    return texts.select(*keys, words).where("word <> ''").groupBy(*keys, "word").agg(F.count("*").alias("n"))


def scan_licenses(spark: SparkSession, files: DataFrame, path: str = "path", text: str = "text",
                  least: float = 0.7, inherit: bool = True) -> DataFrame:
    """One row per row of ``files``: ``path``, ``license``, ``similarity``, ``inherited_from``.

    The best template with a cosine of at least ``least`` whose naming words all
    occur gives the licence; ties go to the first name.  Where a text holds notices of several licences, the best match
    counts, then the number of matches.  Licence files are known by their names.  ``inherited_from`` is the folder whose licence file
    applies, null for a file's own notice.  Without either all three are null.
    Where paths are mere names and no folders, ``inherit=False`` leaves only own notices.
    Null texts hold no notice, a null path has no folders; rows that share a path
    share the best of their notices.
    """
    rows = files.select(F.col(path).alias("path"), F.col(text).alias("text"))
    templates = spark.createDataFrame(
        [(i, name, " ".join(t.lower().split("*")[1::2]).split(), t) for i, (name, t) in enumerate(TEMPLATES)],
        "template int, license string, names array<string>, text string")
    terms = word_counts(templates, "template", "license", "names")

    cuts = F.concat(F.split("text", BETWEEN_LINES), F.split("text", BETWEEN_SENTENCES))
    notices = rows.where(F.col("text").rlike(MARKS)).select(
        "path", F.explode(F.array_distinct(F.filter(cuts, lambda part: part.rlike(MARKS)))).alias("text"))
    # Equal sentences are scored once, however many files repeat them.
    words = stored(spark, word_counts(notices.select("text").distinct().withColumn("sentence", F.col("text")), "sentence"),
                   "sentence-words")
    total = rows.count()
    frequencies = rows.select(F.explode(F.array_distinct(F.split(F.lower("text"), BETWEEN_WORDS))).alias("word")) \
        .groupBy("word").agg(F.count("*").alias("df"))
    weights = stored(spark, words.select("word").union(terms.select("word")).distinct().join(frequencies, "word", "left").select(
        "word", (F.log((1.0 + total) / (1 + F.coalesce("df", F.lit(0)))) + 1).alias("weight")), "word-weights")

    def weighed(counts: DataFrame) -> DataFrame:
        return counts.join(weights, "word").withColumn("x", F.col("n") * F.col("weight"))

    sentences = weighed(words)
    length = sentences.groupBy("sentence").agg(F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("length"))
    against = weighed(terms).select("template", "license", "word", F.col("x").alias("y"), F.size("names").alias("names"),
                                    F.array_contains("names", F.col("word")).cast("int").alias("named"))
    extent = against.groupBy("template").agg(F.sqrt(F.sum(F.col("y") * F.col("y"))).alias("extent"))
    scores = sentences.join(against, "word").groupBy("sentence", "template", "license", "names").agg(
        F.sum(F.col("x") * F.col("y")).alias("dot"), F.sum("named").alias("named")).where("named = names") \
        .join(length, "sentence").join(extent, "template") \
        .withColumn("similarity", F.round(F.col("dot") / (F.col("length") * F.col("extent")), 9)) \
        .where(F.col("similarity") >= least)
    fits = scores.groupBy(F.col("sentence").alias("text"), "license").agg(
        F.max("similarity").alias("similarity"), F.count("*").alias("matches"))
    own = stored(spark, notices.join(fits, "text").groupBy("path", "license").agg(
        F.max("similarity").alias("similarity"), F.sum("matches").alias("matches")).groupBy("path").agg(
        F.min(F.struct((-F.col("similarity")).alias("order"), (-F.col("matches")).alias("matches"), "license")).alias("best"))
        .select("path", "best.license", (-F.col("best.order")).alias("similarity")), "notices")

    every = own.select("path", "license", "similarity", F.lit(None).cast("string").alias("inherited_from"))
    if not inherit:
        return rows.select("path").join(every, "path", "left").withColumnRenamed("path", path)
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    folders = own.where(F.col("path").rlike(LICENCE_FILE)).select(folder.alias("folder"), "license", "similarity").groupBy("folder").agg(
        F.min(F.struct((-F.col("similarity")).alias("order"), "license")).alias("given"))
    bare = rows.select("path").where("path is not null").distinct().join(own, "path", "left_anti")
    parts = F.split("path", "/")
    above = bare.select("path", F.explode(F.sequence(F.lit(0), F.size(parts) - 1)).alias("depth")) \
        .withColumn("folder", F.array_join(F.slice(parts, 1, F.col("depth")), "/"))
    inherited = above.join(folders, "folder").groupBy("path").agg(F.max(F.struct("depth", "folder", "given")).alias("near")) \
        .select("path", "near.given.license", (-F.col("near.given.order")).alias("similarity"),
                F.col("near.folder").alias("inherited_from"))
    return rows.select("path").join(every.union(inherited), "path", "left").withColumnRenamed("path", path)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence of every document by its own notice, or by the licence file of a folder above its source.

    A document whose source is the path of a licence file, such as ``tool/LICENSE``,
    is that file.  All others lie below their source, each by itself, so documents
    that merely share a source pass nothing on.
    """
    source = F.col("source")
    path = F.when(source.contains("/") & source.rlike(LICENCE_FILE), source).otherwise(F.concat_ws("/", "source", "lang", "doc_id"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(path.alias("path"), "doc_id", "text")
    found = scan_licenses(spark, docs.select("path", "text")).distinct()
    return docs.select("path", "doc_id").join(found, "path").select(*found.columns, "doc_id")
