"""Licence notices in texts, recognised by templates of their wording.

Passages around telling words are compressed with each template whose words they
have as a raw dictionary, and the templates are ranked by the bytes they save.  Down the
ranking, a notice counts only if its wording differs by next to nothing, until
every telling word is explained or no template saves anything.
"""

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What short notices call a licence, by SPDX name.
NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache 2.0", "Apache-2.0"),
    "MIT": ("the MIT License", "an MIT License", "MIT License", "MIT"),
    "ISC": ("the ISC License", "ISC License", "ISC"),
    "BSD": ("the BSD License", "a BSD License", "a BSD-style License", "BSD License"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License", "BSD-2-Clause"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License", "the Modified BSD License", "BSD-3-Clause"),
    "MPL-2.0": ("the Mozilla Public License, v. 2.0", "the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "MPL 2.0", "MPL-2.0"),
    "EPL-2.0": ("the Eclipse Public License, version 2.0", "the Eclipse Public License v. 2.0", "the Eclipse Public License 2.0", "EPL-2.0"),
    "Unlicense": ("the Unlicense",),
    "CC0-1.0": ("CC0 1.0", "CC0", "CC0-1.0", "the CC0 1.0 Universal License", "the Creative Commons Zero License", "the Creative Commons CC0 License"),
}
for _short, _long, _versions in (("GPL", "General", "23"), ("LGPL", "Lesser General", ("2.1", "3")), ("LGPL", "Library General", "2"), ("AGPL", "Affero General", "3")):
    for _v in _versions:
        _full = _v if "." in _v else f"{_v}.0"
        _names = [f"the GNU {_long} Public License{between}{v}" for v in {_v: 0, _full: 0} for between in (", version ", " v", " ")]
        _names += [f"{the}{gnu}{_short}{between}{v}" for the in ("", "the ") for gnu in ("", "GNU ") for v in {_v: 0, _full: 0} for between in (" version ", " v", "v", " ", "-")]
        NAMES[f"{_short}-{_full}"] = (*NAMES.get(f"{_short}-{_full}", ()), *_names)
for _short, _long in (("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-NC", "-NonCommercial"), ("BY-ND", "-NoDerivatives"), ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", "-NonCommercial-NoDerivatives")):
    for _v, _kind in (("4.0", "International"), ("3.0", "Unported")):
        _names = [f"{the} Creative Commons Attribution{_long} {_v} {kind}License" for the in ("a", "the") for kind in (f"{_kind} ", "")]
        NAMES[f"CC-{_short}-{_v}"] = (f"CC {_short} {_v}", f"CC-{_short}-{_v}", *_names)
#: What stands before the name; the longest wording that fits is reported.
OPENINGS = ("under", "licensed under", "released under", "distributed under", "available under", "this work is licensed under", "under the terms of", "subject to the terms of", "SPDX-License-Identifier:", "License:")
#: Names of other things too, which count only after a clearer opening.
AMBIGUOUS = ("under MIT", "under ISC")
_PUBLISHED = "under the terms of the GNU {} Public License as published by the Free Software Foundation{} either version {} of the License"
#: Wording of long notices, by SPDX name.
LONG_NOTICES = {
    "MIT": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",),
    "GPL-2.0": (_PUBLISHED.format("General", ";", "2"),),
    "GPL-3.0": (_PUBLISHED.format("General", ",", "3"),),
    "LGPL-2.0": (_PUBLISHED.format("Library General", ";", "2"), _PUBLISHED.format("Lesser General", ";", "2")),
    "LGPL-2.1": (_PUBLISHED.format("Lesser General", ";", "2.1"),),
    "LGPL-3.0": (_PUBLISHED.format("Lesser General", ",", "3"),),
    "AGPL-3.0": (_PUBLISHED.format("Affero General", ",", "3"),),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
}
NOTICES = {name: (*LONG_NOTICES.get(name, ()), *(f"{o} {n}" for n in NAMES.get(name, ()) for o in OPENINGS if f"{o} {n}" not in AMBIGUOUS)) for name in {**NAMES, **LONG_NOTICES}}
TELLING = r"(?i)licen[sc]ed?\b|permission is hereby|permission to use|redistribution and use|free and unencumbered|\b(?:under|subject to)\s+(?:the\s+)?(?:terms\s+of\s+)?(?:the\s+)?(?:GNU|[AL]?GPL|MIT|ISC|BSD|MPL|EPL|CC|CC0|Apache|Unlicense)\b"
BEFORE, AFTER = 120, 240
#: The share of a template's words that may differ.
MOST_DIFFERENT = 0.1
_WORD = re.compile(r"\w+(?:[.-]\w+)*")
FOUND = "doc_id long, start int, end int, license string, saved_bytes int, missing_words int, extra_words int"


def find_licenses(documents: DataFrame, notices: dict = NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each notice: ``doc_id, start, end, license, saved_bytes, missing_words, extra_words``.

    ``start`` and ``end`` are in characters.  Texts without a notice, empty and
    null ones give no row; repeated rows give theirs each.  Of overlapping
    notices one with a template's exact words is reported before one that differs,
    and then the one whose template saves most bytes.
    """
    telling = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where(F.col("text").rlike(TELLING))
    templates = tuple((name, text) for name, texts in notices.items() for text in texts)
    return telling.mapInArrow(lambda batches: _find(batches, templates), FOUND)


def _find(batches: Iterator[pa.RecordBatch], templates: tuple) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(i, *found) for i, text in zip(batch["doc_id"].to_pylist(), batch["text"]) for found in notices_in(text.as_py(), templates)]
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], [f.split()[0] for f in FOUND.split(", ")])


@lru_cache(maxsize=4)
def _wanted(templates: tuple) -> list[tuple[list[str], frozenset]]:
    """The words of every template, in order and as a set."""
    words = [_WORD.findall(text.lower()) for _, text in templates]
    return [(w, frozenset(w)) for w in words]


@lru_cache(maxsize=4096)
def _compressor(text: str | None = None) -> zstandard.ZstdCompressor:
    if text is None:
        return zstandard.ZstdCompressor(level=3, write_content_size=False)
    raw = zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, write_content_size=False, dict_data=raw)


def notices_in(text: str, templates: tuple) -> list[tuple]:
    """``start, end, name, saved bytes, missing words, extra words`` of every notice in ``text``."""
    blocks: list[list[int]] = []
    for m in re.finditer(TELLING, text):
        a, b = max(0, m.start() - BEFORE), min(len(text), m.end() + AFTER)
        if blocks and a <= blocks[-1][1] and b - blocks[-1][0] <= 4 * (BEFORE + AFTER):
            blocks[-1][1] = b
        else:
            blocks.append([a, b])
    found = []
    for a, b in blocks:
        raw = text[a:b].lower().encode()
        words = [(m.start() + a, m.end() + a, m[0].lower()) for m in _WORD.finditer(text[a:b])]
        here, plain_words = {w[2] for w in words}, [w[2] for w in words]
        alone, ranking = len(_compressor().compress(raw)), []
        for k, ((name, template), (wanted, distinct)) in enumerate(zip(templates, _wanted(templates))):
            if len(distinct - here) <= MOST_DIFFERENT * len(wanted):
                ranking.append((alone - len(_compressor(template).compress(raw)), len(wanted), -k, name, wanted))
        unexplained, near = [m.start() + a for m in re.finditer(TELLING, text[a:b])], []

        def explain(start: int, end: int, *notice) -> None:
            if all(end <= f[0] or start >= f[1] for f in found):
                found.append((start, end, *notice))
                unexplained[:] = [at for at in unexplained if not start <= at < end]

        for saved, _, _, name, wanted in sorted(ranking, reverse=True):
            if saved <= 0 or not unexplained:
                break
            for first, last, missing, extra in _wordings(wanted, plain_words):
                notice = (words[first][0], words[last][1], name, saved, missing, extra)
                if missing + extra:
                    near.append(notice)
                else:
                    explain(*notice)
        for notice in sorted(near, key=lambda n: n[4] + n[5]):  # an exact wording comes before one that is nearly right
            explain(*notice)
    return sorted(found)


def _wordings(wanted: list[str], words: list[str]) -> Iterator[tuple[int, int, int, int]]:
    """Places where ``words`` has the ``wanted`` ones but for a few: first, last, missing, extra."""
    most = int(MOST_DIFFERENT * len(wanted))
    at = 0
    while at < len(words):
        if words[at] not in wanted[: most + 1]:
            at += 1
            continue
        equal = [m for m in SequenceMatcher(None, wanted, words[at : at + len(wanted) + most], autojunk=False).get_matching_blocks() if m.size]
        common = sum(m.size for m in equal)
        last = equal[-1].b + equal[-1].size
        missing, extra = len(wanted) - common, last - equal[0].b - common
        if missing + extra <= most and not any(c.isdigit() for w in set(wanted) - set(words[at : at + last]) for c in w):
            yield at + equal[0].b, at + last - 1, missing, extra
            at += last
        else:
            at += 1
