"""Licences stated in documents, recognised by sentence rules.

A text is normalised to lower-case words, so that wrapped lines, comment marks and quotes
don't matter, and searched for known licence sentences. Each document's sentences, in order,
are matched against rules: a licence is stated where all its sentences follow one another,
with any other text between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

_GNU = {"gpl": ("GPL", "gnu general public license", {"2": "june 1991", "3": "29 june 2007"}),
        "lgpl": ("LGPL", "gnu lesser general public license", {"2 1": "february 1999", "3": "29 june 2007"}),
        "agpl": ("AGPL", "gnu affero general public license", {"3": "19 november 2007"})}
_CREATIVE_COMMONS = {"by": "attribution", "by sa": "attribution sharealike", "by nd": "attribution noderivatives",
                     "by nc": "attribution noncommercial", "by nc sa": "attribution noncommercial sharealike",
                     "by nc nd": "attribution noncommercial noderivatives"}

#: Known sentences of licence texts and headers, normalised: lower case, runs of other
#: characters as one blank.
SENTENCES = {
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the software",
    "bsd-use": "redistribution and use in source and binary forms with or without modification are permitted "
               "provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions "
                  "and the following disclaimer",
    "isc-use": "permission to use copy modify and or distribute this software for any purpose with or without fee "
               "is hereby granted",
    "isc-notice": "provided that the above copyright notice and this permission notice appear in all copies",
    "apache-title": "apache license version 2 0 january 2004",
    "mpl-title": "mozilla public license version 2 0 1 definitions",
    "mpl-header": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc0-title": "cc0 1 0 universal",
}
#: Names that follow "licensed under the" and the like, as patterns over normalised text.
NAMES = {
    "mit-name": "(?:mit|expat) licen[sc]e",
    "apache-name": "apache(?: software)? licen[sc]e (?:version |v )?2(?: 0)?|apache 2 0",
    "bsd-name": "(?:(?:new|modified|simplified|revised|[23] clause) )?bsd(?: [23] clause)?(?: licen[sc]e)?",
    "isc-name": "isc licen[sc]e",
    "mpl-name": "mozilla public licen[sc]e (?:version |v )?2 0|mpl 2 0",
    "cc0-name": "(?:creative commons )?(?:cc0|zero)(?: 1 0)?",
}
#: Each licence's sentences, in order.
RULES = [
    ("MIT", ("mit-name",)), ("MIT", ("mit-notice",)),
    ("Apache-2.0", ("apache-name",)), ("Apache-2.0", ("apache-title",)),
    ("BSD", ("bsd-name",)), ("BSD", ("bsd-use", "bsd-source")),
    ("ISC", ("isc-name",)), ("ISC", ("isc-use", "isc-notice")),
    ("MPL-2.0", ("mpl-name",)), ("MPL-2.0", ("mpl-title",)), ("MPL-2.0", ("mpl-header",)),
    ("CC0-1.0", ("cc0-name",)), ("CC0-1.0", ("cc0-title",)),
]
for _short, (_id, _title, _dates) in _GNU.items():
    for _version, _date in _dates.items():
        _key, _number = f"{_short}{_version.replace(' ', '.')}", _version.replace(" ", ".") if " " in _version else f"{_version}.0"
        _zero = "" if " " in _version else "(?: 0)?"
        SENTENCES[f"{_key}-title"] = f"{_title} version {_version} {_date}"
        NAMES[f"{_key}-name"] = (
            f"{_title.replace('license', 'licen[sc]e')} (?:as published by the free software foundation either )?"
            f"(?:version |v ?)?{_version}{_zero}|(?:gnu )?{_short} ?(?:version |v ?)?{_version}{_zero}")
        RULES += [(f"{_id}-{_number}", (f"{_key}-name",)), (f"{_id}-{_number}", (f"{_key}-title",))]
for _short, _title in _CREATIVE_COMMONS.items():
    for _version in ("1 0", "2 0", "2 5", "3 0", "4 0"):
        _id = f"CC-{_short.replace(' ', '-').upper()}-{_version.replace(' ', '.')}"
        _words = _title.replace("sharealike", "share ?alike").replace("noderiv", "no ?deriv").replace("noncomm", "non ?comm")
        NAMES[f"{_id.lower()}-name"] = f"(?:cc|creative commons) (?:{_short}|{_words}) {_version}"
        RULES.append((_id, (f"{_id.lower()}-name",)))

_UNDER = (r"(?<! not )(?:(?:re)?licen[sc]ed|released|distributed|available|published|provided|shared|modify it|dedicated to the "
          r"public domain) under (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?")


def _found(text: Column) -> Column:
    """The known sentences and statements in a text, in order."""
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    known = "|".join([*SENTENCES.values(), f"{_UNDER}(?:{'|'.join(NAMES.values())})"])
    return F.regexp_extract_all(words, F.lit(rf"(?<= )(?:{known})(?= )"), F.lit(0))


def _identifier(found: Column) -> Column:
    name = F.lit(None).cast("string")
    for key, pattern in NAMES.items():
        name = F.when(found.rlike(f" under (?:.* )?(?:{pattern})$"), key).otherwise(name)
    for key, sentence in SENTENCES.items():
        name = F.when(found == sentence, key).otherwise(name)
    return name


def stated_licences(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row per row of ``documents``: the id, ``sentence_ids`` in order and ``licences``.

    Both lists are empty for texts without known sentences and for null and empty texts.
    Repeated rows give repeated results; other columns are left out.
    """
    found = F.array(*(F.when(F.col("__order").rlike(" .*".join(f" {key} " for key in keys).replace("  ", " ")), name)
                      for name, keys in RULES))
    return (documents.select(id_col, F.transform(_found(F.coalesce(F.col(text_col), F.lit(""))), _identifier)
                             .alias("sentence_ids"))
            .withColumn("__order", F.concat(F.lit(" "), F.array_join("sentence_ids", "  "), F.lit(" ")))
            .select(id_col, "sentence_ids", F.array_distinct(F.array_compact(found)).alias("licences")))


def stated_licences_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that each document states."""
    return stated_licences(spark.read.parquet(f"{base_dir}/documents.parquet"))
