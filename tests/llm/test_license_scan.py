"""Licence notices, against a search of every word position."""

import re

import pytest

from gridcover.llm import license_scan

WORD = re.compile(license_scan.WORD)
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
#: Texts made up for the test.
NOTICES = [
    "Released under the MIT License.", "x Under--the\nmit   LICENSE, under the MIT license; and Apache License, Version 2.0",
    "Licensed under CC BY-NC 4.0. Also cc by\tnc cc by nc", "under the mit licenses", "under the é mit license",
    "This work is licensed under the GNU General Public License, version 3.", "the mit the under license",
    "Permission is hereby granted, free of charge, to any person obtaining a copy", "under the MİT license",
    "Apache License Version 2" * 3, "mit " * 500 + "under the mit license " * 300, "cc by nc",
]


def expected(text):
    words = WORD.findall((text or "").translate(LOWER))
    places = [(i, label) for label, phrase in license_scan.NAMES for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_no_rows_and_no_python(spark):
    found = license_scan.license_notices(spark.createDataFrame([], "doc_id long, text string"))
    assert found.count() == 0 and "Python" not in found._jdf.queryExecution().toString()
