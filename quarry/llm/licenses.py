"""License notices and full license texts in documents, found by conditional compression.

Texts are compared as words, so line breaks and comment signs don't matter.
Short names and standard headers must occur word by word. For a full license,
runs of five words show where in a document it may stand. Each such stretch is
compressed alone and with the template as a raw dictionary; a full text must
save bytes, and comparing the words confirms it: few may differ, and none that
tells licenses or versions apart.
"""

from __future__ import annotations

import difflib
import pkgutil
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import slices
from quarry.session import table

# Full texts by SPDX identifier, in the folder license_texts.
TEXTS = ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GFDL-1.2-only", "GFDL-1.3-only", "GPL-1.0-only", "GPL-2.0-only",
         "GPL-3.0-only", "ISC", "LGPL-2.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MIT", "MPL-1.1", "MPL-2.0")
# Names by SPDX identifier. A BSD license of unknown kind has no identifier of its own.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License", "under Apache 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License"],
    "LicenseRef-BSD": ["BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
    "EPL-1.0": ["Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "ISC": ["ISC License"],
    "LGPL-2.0-only": ["GNU Library General Public License, version 2"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0", "MPL 2.0"],
    "Unlicense": ["The Unlicense"],
}
CC = {"BY": "Attribution", "BY-NC": "Attribution-NonCommercial", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
      "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
GNU = {"GPL": ("General", ("1.0", "2.0", "3.0")), "LGPL": ("Lesser General", ("2.1", "3.0")), "AGPL": ("Affero General", ("3.0",)),
       "GFDL": ("Free Documentation", ("1.1", "1.2", "1.3"))}
LATER = ("+", " or later", " or any later version", " or (at your option) any later version")
CANDIDATE = (r"(?i)licen[cs]e|apache|bsd|gpl|mpl|gfdl|cc0|cc[ -]by|creative\s+commons|redistribution\s+and\s+use"
             r"|permission\s+(is\s+hereby|to\s+use)")
WORD = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)*|(?<=[0-9])\+")
LOWER = {c: c + 32 for c in range(65, 91)}
FILLERS = {"the", "version", "v"}
# Words that tell licenses apart; so does every number with a point.
TELLING = {"gnu", "lesser", "library", "affero", "general", "documentation", "mozilla", "apache", "creative", "commons", "noncommercial",
           "sharealike", "noderivatives"}
RUN = 5
MIN_RUNS = 0.3
MAX_CHANGED_WORDS = 0.2


class Template(NamedTuple):
    license: str
    words: list[str]
    given: zstandard.ZstdCompressor


def split_words(text: str) -> tuple[list[str], list[int]]:
    """Words in lower case, without fillers, and where each begins; 2.0 and 2 are one version."""
    words, places = [], []
    # Only ASCII letters change, so that places stay right.
    for m in WORD.finditer(text.translate(LOWER)):
        word = m[0]
        if word not in FILLERS:
            words.append("license" if word == "licence" else word.removesuffix(".0"))
            places.append(m.start())
    return words, places


def _template(license: str, text: str) -> Template:
    given = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return Template(license, split_words(text)[0], zstandard.ZstdCompressor(dict_data=given))


def names() -> Iterator[tuple[str, str]]:
    """Every name and standard header with its license."""
    plain = {k: list(v) for k, v in NAMES.items()}
    for kind, long in CC.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            plain[f"CC-{kind}-{version}"] = [f"CC {kind} {version}", f"Creative Commons {long} {version}",
                                             f"Creative Commons {long} License {version}"]
    for short, (long, versions) in GNU.items():
        full = f"GNU {long}" + " Public" * (short != "GFDL") + " License"
        for version in versions:
            heads = [f"{full} {version}", f"{short} {version}", f"{short}v{version}",
                     f"{full} as published by the Free Software Foundation; version {version}",
                     f"{full} as published by the Free Software Foundation, either version {version} of the License",
                     f"version {version} of the {full}"]
            plain[f"{short}-{version}-only"] = heads
            plain[f"{short}-{version}-or-later"] = [h + x for h in heads for x in LATER]
    for license, forms in plain.items():
        yield from ((license, form) for form in forms)
        yield license, f"SPDX-License-Identifier: {license}"


@cache
def templates() -> tuple[dict, list[Template], dict]:
    """Names by their first two words, full texts, and where in them each run of words stands that occurs once."""
    short = defaultdict(list)
    for license, form in names():
        t = _template(license, form)
        short[tuple(t.words[:2])].append(t)
    full = [_template(k, pkgutil.get_data("quarry.llm", f"license_texts/{k}.txt").decode()) for k in TEXTS]
    runs = defaultdict(list)
    for k, t in enumerate(full):
        own = defaultdict(list)
        for i, run in enumerate(zip(*(t.words[j:] for j in range(RUN)))):
            own[run].append(i)
        for run, at in own.items():
            if len(at) == 1:
                runs[run].append((k, at[0]))
    return dict(short), full, dict(runs)


def changed_words(template: list[str], words: list[str]) -> int | None:
    """How many words differ, or None if one of them tells licenses apart."""
    changed = 0
    for tag, a, b, c, d in difflib.SequenceMatcher(None, template, words, False).get_opcodes():
        if tag != "equal":
            if any(w in TELLING or "." in w for w in template[a:b] + words[c:d]):
                return None
            changed += max(b - a, d - c)
    return changed


def find_licenses(text: str) -> list[tuple[int, str, int, int]]:
    """``(place, license, saved bytes, changed words)`` of every notice and full text, in order."""
    short, full, runs = templates()
    words, places = split_words(text)
    alone = zstandard.ZstdCompressor()

    def saved(t: Template, start: int, stop: int) -> int:
        part = text[places[start]:places[stop] if stop < len(places) else len(text)].encode()
        return len(alone.compress(part)) - len(t.given.compress(part))

    copies: dict[int, list[list[tuple[int, int]]]] = defaultdict(list)
    for i, run in enumerate(zip(*(words[j:] for j in range(RUN)))):
        for k, at in runs.get(run, ()):
            if not copies[k] or at <= copies[k][-1][-1][1] or i - copies[k][-1][-1][0] > len(full[k].words):
                copies[k].append([])
            copies[k][-1].append((i, at))
    found = []
    for k, each in copies.items():
        t = full[k]
        for hits in each:
            if len(hits) >= MIN_RUNS * len(t.words):
                start, stop = max(0, hits[0][0] - hits[0][1]), min(len(words), hits[-1][0] + len(t.words) - hits[-1][1])
                less, changed = saved(t, start, stop), changed_words(t.words, words[start:stop])
                if less > 0 and changed is not None and changed <= MAX_CHANGED_WORDS * len(t.words):
                    found.append((0, changed / len(t.words), -less, t.license, start, stop, changed))
    for i, pair in enumerate(zip(words, words[1:])):
        for t in short.get(pair, ()):
            stop = i + len(t.words)
            if words[i:stop] == t.words:
                found.append((1, -len(t.words), -saved(t, i, stop), t.license, i, stop, 0))
    taken, out = [], []
    for _, _, less, license, start, stop, changed in sorted(found):
        if all(stop <= a or b <= start for a, b in taken):
            taken.append((start, stop))
            out.append((places[start], license, -less, changed))
    return sorted(out)


def scan(docs: DataFrame) -> DataFrame:
    """``(doc_id, line_no, license, saved_bytes, changed_words)`` for each notice or license text in ``docs(doc_id, text)``.

    ``line_no`` is the line in which it begins. A license named without its
    version isn't returned. Null and empty texts have no lines. Repeated rows
    are returned as often as they occur.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            out = [(row["doc_id"], row["text"].count("\n", 0, place), *rest)
                   for row in part.to_pylist() for place, *rest in find_licenses(row["text"])]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64()))],
                    ["doc_id", "line_no", "license", "saved_bytes", "changed_words"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(F.col("text").rlike(CANDIDATE))
            .mapInArrow(run, "doc_id long, line_no int, license string, saved_bytes long, changed_words long"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices of all documents."""
    return scan(table(spark, root, "documents"))
