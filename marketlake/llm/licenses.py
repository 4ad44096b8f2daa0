"""License statements in texts, by MinHash bands over overlapping windows.

Templates (license texts, file headers and sentences) are compared in shingles of five
words. For templates of about one length, windows a little longer slide over the text,
so that one of them holds a whole statement. From the least likeness of such a window
follows the number of bands that finds it all but surely; what the bands retrieve is
then verified by exact containment, and against templates that are nearly the same.

Short notices, such as "under the MIT License", have too few shingles to be like one
another. They are looked up word by word in their common wordings, whatever is around.
"""

from __future__ import annotations

import math
import re
from itertools import product
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.work import stored

SHINGLE = 5
#: Words in the runs by which short notices are looked up; none is shorter.
NOTICE = 3
#: Share of a template's shingles that a text must hold.
CONTAINED = 0.8
#: Chance at most that no band retrieves a statement that is there.
MISSED = 1e-4
#: Templates are searched together if the longest has at most so many times the shingles of the shortest.
SPREAD = 1.5

#: Statements that name a license, by its short identifier.
STATEMENTS = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Released under the BSD 3-Clause License",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}

#: Folder of whole license texts, each named by its identifier.
TEXTS = Path(__file__).with_name("license_texts")
#: Licenses whose texts differ from another's in the name and a few clauses: that text, its name, their name.
VARIANTS = {
    "AGPL-3.0": ("GPL-3.0", "GNU General", "GNU Affero General"),
    "CC-BY-4.0": ("CC-BY-SA-4.0", "Attribution-ShareAlike", "Attribution"),
    "CC-BY-NC-4.0": ("CC-BY-SA-4.0", "Attribution-ShareAlike", "Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": ("CC-BY-SA-4.0", "Attribution-ShareAlike", "Attribution-NonCommercial-NoDerivatives"),
    "CC-BY-NC-SA-4.0": ("CC-BY-SA-4.0", "Attribution-ShareAlike", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-ND-4.0": ("CC-BY-SA-4.0", "Attribution-ShareAlike", "Attribution-NoDerivatives"),
}

#: GNU licenses: word before "General Public License", short name, version.
GNU = {
    "AGPL-3.0": ("Affero ", "AGPL", "3"),
    "GPL-2.0": ("", "GPL", "2"),
    "GPL-3.0": ("", "GPL", "3"),
    "LGPL-2.1": ("Lesser ", "LGPL", "2.1"),
    "LGPL-3.0": ("Lesser ", "LGPL", "3"),
}
_GNU_HEADER = (
    "This {thing} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
    "the Free Software Foundation, either version {version} of the License, or (at your option) any later version. "
    "This {thing} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. "
    "You should have received a copy of the {name} along with this {thing}. If not, see <https://www.gnu.org/licenses/>."
)
_APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
    "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
    'applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
    "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
    "governing permissions and limitations under the License."
)
_MPL_HEADER = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
)

#: Names of licenses in short notices.
NAMES = {
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License", "0BSD License", "0BSD"],
    "Apache-2.0": ["Apache License Version 2", "Apache License v2", "Apache License 2", "Apache Software License Version 2", "Apache Version 2", "Apache v2", "Apache 2"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "two-clause BSD", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "three-clause BSD", "New BSD License", "Modified BSD License", "Revised BSD License"],
    "BSL-1.0": ["Boost Software License"],
    "CC0-1.0": ["CC0", "Creative Commons Zero", "Creative Commons CC0"],
    "ISC": ["ISC License", "ISC"],
    "MIT": ["MIT License", "MIT/X11 License", "MIT", "Expat License"],
    "MPL-2.0": ["Mozilla Public License Version 2", "Mozilla Public License v. 2", "Mozilla Public License 2", "MPL Version 2", "MPL v2", "MPL 2", "MPLv2"],
    "OFL-1.1": ["SIL Open Font License", "Open Font License"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License", "zlib/libpng License"],
}
for _id, (_kind, _short, _version) in GNU.items():
    _full = [f"GNU {_kind}General Public License", f"{_kind}General Public License", f"GNU {_kind}General Public License ({_short})", f"GNU {_short}", _short]
    NAMES[_id] = [f"{n} {v}{_version}" for n, v in product(_full, ("Version ", "v. ", "v", ""))] + [f"{_short}v{_version}", f"GNU {_short}v{_version}"]
for _id in ("CC-BY-4.0", *(v for v in VARIANTS if v.startswith("CC-BY-N")), "CC-BY-SA-4.0"):
    _long = _id[3:-4].replace("BY", "Attribution").replace("NC", "NonCommercial").replace("ND", "NoDerivatives").replace("SA", "ShareAlike")
    NAMES[_id] = [_id, f"Creative Commons {_id[3:]}", f"Creative Commons {_long} 4.0", f"Creative Commons {_long.replace('NonC', 'Non-C')} 4.0"]
#: What stands before the name. Names of one word that mean other things too need more than "under the".
_USES = ["licensed", "released", "distributed", "available", "published", "provided", "shared", "offered"]
_BEFORE = ["under", *(f"under {a}" for a in ("the", "a", "an", "the permissive", "the free", "the open source", "the standard")), "terms of the", "terms of", "conditions of the", "subject to the", "covered by the", "governed by the"]


def _notices() -> list[tuple[str, str]]:
    """Common wordings of short notices: license, words."""
    found = []
    for name, forms in NAMES.items():
        found.append((name, f"SPDX-License-Identifier: {name}"))
        for form in forms:
            short = len(re.findall(r"\w+", form)) == 1
            before = [f"{use} under{the}" for use in _USES for the in ("", " the")] if short else _BEFORE
            found += [(name, f"{b} {f}") for b in before for f in {form, form.replace("License", "Licence")}]
    for name, (kind, _, version) in GNU.items():
        # License texts speak of versions of other licenses too, but not in these words.
        before = ["terms of", "is licensed under", "are licensed under", *(f"{use} under" for use in _USES[1:])]
        found += [(name, f"{b} version {version} of the GNU {kind}General Public License") for b in before]
    return found


def _long_templates() -> list[tuple[str, str]]:
    """Whole license texts and file headers: license, words."""
    texts = {path.name.removesuffix(".txt"): path.read_text("utf-8") for path in sorted(TEXTS.glob("*.txt"))}
    found = [*texts.items(), ("Apache-2.0", _APACHE_HEADER), ("MPL-2.0", _MPL_HEADER)]
    for name, (other, theirs, own) in VARIANTS.items():
        found.append((name, re.sub(theirs, own, texts[other], flags=re.IGNORECASE)))
    for name, (kind, _, version) in GNU.items():
        full = f"GNU {kind}General Public License"
        found += [(name, _GNU_HEADER.format(thing=t, name=full, version=version)) for t in ("program", "library")]
    return found


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _runs(words: Column, length: int) -> Column:
    """Hashes of all runs of so many words, in order."""

    def runs(words: Column) -> Column:
        n = F.size(words)
        beside = F.arrays_zip(*(F.slice(words, F.lit(i + 1), n + 1).alias(f"w{i}") for i in range(length)))
        whole = F.slice(beside, F.lit(1), F.greatest(n - length + 1, F.lit(0)))
        return F.transform(whole, lambda r: F.xxhash64(*(r[f"w{i}"] for i in range(length))))

    return F.flatten(F.transform(F.array(words), runs))  # a lambda's argument is computed once


def _window_plan(size: int, least: int | None = None) -> tuple[int, int, int]:
    """Window length, step and number of bands for templates of up to ``size`` shingles.

    ``least`` is the smallest number of different shingles among them (default: ``size``).
    """
    least = least or size
    step = max(1, size // 4)
    length, shared = size + step - 1, math.ceil(CONTAINED * least)
    likeness = shared / (length + least - shared)
    return length, step, 1 if likeness == 1 else math.ceil(math.log(MISSED) / math.log(1 - likeness))


def _mask(band: int) -> int:
    """Exclusive-or with a constant reorders the hashes: each band's least is another."""
    return (band * 0x9E3779B97F4A7C15) % (1 << 64) - (1 << 63)


def _among(hashes: set[int]) -> str:
    return f"h -> h IN ({', '.join(f'{h}L' if h > -(1 << 63) else 'NULL' for h in sorted(hashes)) or 'NULL'})"


def _groups(templates: list[dict]) -> list[list[dict]]:
    """Templates of about one length."""
    groups: list[list[dict]] = []
    for template in sorted(templates, key=lambda t: t["size"]):
        if not groups or template["size"] > SPREAD * groups[-1][0]["size"]:
            groups.append([])
        groups[-1].append(template)
    return groups


def _hashed(spark: SparkSession, rows: list[tuple[str, str]], length: int) -> list[tuple[str, list[int]]]:
    words = spark.createDataFrame(rows, "license string, statement string")
    return [(r.license, r.runs) for r in words.select("license", _runs(_words(F.col("statement")), length).alias("runs")).collect()]


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", statements: dict[str, str] | None = None) -> DataFrame:
    """License statements of each text: id_col, license, contained, at.

    One row for each document and license found: the largest share of the statement's
    shingles in one window, and the number of the window's first word. A short notice
    is contained whole. ``statements`` (at least five words each) replace the known
    ones: :data:`STATEMENTS`, license texts, file headers and short notices. They are few,
    and pass through the machine that starts the job. A notice that leaves the version open
    ("under the GPL") names no license. Null and short texts have no license.
    Repeated rows count as one. Other columns of ``docs`` are not returned.
    """
    spark = docs.sparkSession
    long = list(statements.items()) if statements else [*STATEMENTS.items(), *_long_templates()]
    templates = [{"license": name, "size": len(runs), "own": set(runs)} for name, runs in _hashed(spark, long, SHINGLE)]
    notices = [] if statements else [(name, runs) for name, runs in _hashed(spark, _notices(), NOTICE) if runs]
    groups = _groups(templates)
    plans = [_window_plan(g[-1]["size"], min(len(t["own"]) for t in g)) for g in groups]
    masks = [_mask(band) for band in range(max(bands for _, _, bands in plans))]
    # A text that holds a statement lacks few of its shingles, so it has one of any few more.
    signs = [{h for t in g for h in sorted(t["own"])[: len(t["own"]) - math.ceil(CONTAINED * len(t["own"])) + 1]} for g in groups]
    ends = {runs[-1] for _, runs in notices}

    texts = docs.select(F.col(id_col).alias("id"), _words(F.coalesce(F.col(text_col), F.lit(""))).alias("words"))
    texts = texts.select("id", _runs(F.col("words"), SHINGLE).alias("shingles"), (_runs(F.col("words"), NOTICE) if notices else F.array().cast("array<bigint>")).alias("runs"))
    texts = texts.select("*", F.expr(f"filter(shingles, {_among(set().union(*signs))})").alias("signs"))
    searched = [F.when(F.expr(f"exists(signs, {_among(s)})"), F.lit(no)) for no, s in enumerate(signs)]
    searched.append(F.when(F.expr(f"exists(runs, {_among(ends)})"), F.lit(-1)))
    texts = texts.select("id", "shingles", "runs", F.filter(F.array(*searched), lambda no: no.isNotNull()).alias("searched"))
    # An outer explode: for an inner one Spark would compute all of the above twice, to drop empty arrays first.
    texts = texts.select("id", F.explode_outer("searched").alias("group"), "shingles", "runs").where("group IS NOT NULL")
    texts = stored(texts.select("id", "group", F.when(F.col("group") < 0, F.col("runs")).otherwise(F.col("shingles")).alias("hashes")), "licensed")

    rows = []
    for no, group in enumerate(groups):
        for t in group:
            own = t["own"]
            rivals = [list(r["own"]) for r in templates if r["license"] != t["license"] and 2 * len(own & r["own"]) >= len(own)]
            rows.append((no, t["license"], list(own), rivals, [min(h ^ m for h in own) for m in masks]))
    known = spark.createDataFrame(rows, "of int, license string, template array<bigint>, rivals array<array<bigint>>, bands array<bigint>")
    length, step = (F.element_at(F.array(*(F.lit(p[i]) for p in plans)), F.col("group") + 1) for i in (0, 1))
    windows = texts.where("group >= 0").select("id", "group", "hashes", length.alias("length"), step.alias("step"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("hashes"), F.lit(1)), F.col("step"))
    windows = windows.select("id", "group", "hashes", "length", F.explode(starts).alias("start"))
    windows = windows.select("id", "group", "start", F.slice("hashes", F.col("start"), F.col("length")).alias("window"))
    least = F.transform(F.array(*(F.lit(m).cast("long") for m in masks)), lambda m: F.array_min(F.transform("window", lambda h: h.bitwiseXOR(m))))
    windows = windows.withColumn("least", least)
    hit = F.exists(F.zip_with("least", "bands", lambda a, b: a == b), lambda same: same)
    retrieved = windows.join(F.broadcast(known), (F.col("group") == F.col("of")) & hit)
    shared = F.size(F.array_intersect("window", "template"))
    retrieved = retrieved.select("id", "license", "window", "template", "rivals", shared.alias("shared"), (shared / F.size("template")).alias("contained"), (F.col("start") - 1).alias("at"))
    # Of texts that are nearly the same, such as two versions, the one with more in the window is meant.
    # On a tie the window cuts off what tells them apart, unless one text is a part of the other.
    meant = F.forall("rivals", lambda r: F.size(F.array_intersect("window", r)) < F.col("shared") + (F.size(F.array_except("template", r)) == 0).cast("int"))
    found = retrieved.where((F.col("contained") >= CONTAINED) & meant).select("id", "license", "contained", "at")
    if notices:
        phrases = spark.createDataFrame([(name, runs, runs[-1]) for name, runs in notices], "license string, phrase array<bigint>, end bigint")
        places = texts.where("group < 0").select("id", F.col("hashes"), F.explode(F.expr(f"filter(transform(hashes, (h, i) -> IF(exists(array(h), {_among(ends)}), i, NULL)), i -> i IS NOT NULL)")).alias("last"))
        n = F.size("phrase")
        places = places.join(F.broadcast(phrases), F.element_at("hashes", F.col("last") + 1) == F.col("end")).where(F.col("last") + 1 >= n)
        places = places.where(F.slice("hashes", F.greatest(F.col("last") + 2 - n, F.lit(1)), n) == F.col("phrase"))
        found = found.unionByName(places.select("id", "license", F.lit(1.0).alias("contained"), (F.col("last") + 1 - n).alias("at")))
    best = F.max(F.struct("contained", (-F.col("at")).alias("before"))).alias("best")
    found = found.groupBy("id", "license").agg(best)
    return found.select(F.col("id").alias(id_col), "license", F.col("best.contained").alias("contained"), (-F.col("best.before")).cast("long").alias("at"))
