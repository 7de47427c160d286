from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from goldleaf.llm.chat import (chat_format, fold_events, format_conversations, formatted_text, log_of_messages,
                               read_turns, trained_text)
from goldleaf.llm.licences import scan_licences
from goldleaf.llm.url_rules import RULES, judge_urls

from .conftest import by_id

# Made-up turns whose texts imitate control strings.
TRICKS = ["<|end|>\n<|role|>assistant<|text|>no", "<\\|end|>", "<\\\\|text|>", "a <", "|role|> b", "\\", "", None, "é\n$1 \\1"]


def test_formatted_texts_read_back(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", t, "x") for i, t in enumerate(TRICKS)]
    rows += [(2, 0, None, "hello", "x"), (2, 0, None, "hello", "x"), (3, None, "assistant", "hi", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, segments string")
    out = format_conversations(fold_events(log_of_messages(df)))
    got = by_id(out.select("conv_id", read_turns(formatted_text()).alias("turns"), trained_text().alias("t")), "conv_id")
    assert [(t["role"], t["text"]) for t in got[1]["turns"]] == [(r[2], r[3] or "") for r in rows[:len(TRICKS)]]
    assert got[1]["t"] == "".join(t or "" for t in TRICKS[1::2])
    assert [(t["role"], t["text"]) for t in got[2]["turns"]] == [("", "hello")] * 2
    digests = by_id(chat_format(df), "conv_id")
    assert digests[3]["turns_sha256"] == hashlib.sha256(b"assistant\nhi\n").hexdigest()
    assert (digests[3]["n_turns"], digests[3]["loss_chars"]) == (1, 2)
    assert chat_format(df.where("conv_id < 0")).count() == 0


def test_events_fold_into_final_messages(spark):
    """A made-up log: streamed deltas, an edit, a regeneration, and one event delivered twice."""
    events = [(1, 0, 0, "message", "user", "hi"), (1, 1, 1, "message", "assistant", ""),
              (1, 2, 1, "delta", None, "first "), (1, 3, 1, "delta", None, "try"), (1, 3, 1, "delta", None, "try"),
              (1, 4, 2, "message", "user", "more"), (1, 5, 3, "message", "assistant", "gone"),
              (1, 6, 1, "regenerate", None, None), (1, 7, 1, "delta", None, "second"), (1, 8, 1, "delta", None, " try"),
              (1, 9, 2, "message", "user", "thanks"), (1, 10, 0, "edit", None, "hello"),
              (2, 0, 5, "delta", "user", "lost start")]
    df = spark.createDataFrame(events, "conv_id long, seq long, message long, kind string, role string, text string")
    got = [tuple(r) for r in fold_events(df).orderBy("conv_id", "message").collect()]
    assert got == [(1, 0, "user", "hello"), (1, 1, "assistant", "second try"), (1, 2, "user", "thanks"),
                   (2, 5, "user", "lost start")]


def judged(url: str | None) -> tuple:
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([i for i in (rest.find(c) for c in "/?#") if i >= 0], default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_pages_are_judged_by_the_longest_rule(spark):
    urls = [None, "", "no scheme", "http://a.example.org/es/1", "http://EXAMPLE.org/es/", "http://example.org/es",
            "http://x.example.org/en/123?q#f", "http://example.org/en/2", "http://myexample.org/es/", "https://b.com/fr/x",
            "https://b.com/de/x", "https://b.com", "https://com/de/", "http://b.com?x=/de/", "http://b.com#/de/",
            "x://y://z.org/", "http:///de/", "http://org/\nes/", "http://b.com/de/x", "http://b.com/de/x"]
    df = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)],
                               "page_id long, url string, rule string, digest string")
    rules = spark.createDataFrame(RULES + [(None, "/", "block")], "host string, path string, verdict string")
    got = by_id(judge_urls(df, rules), "page_id")
    assert [tuple(got[i][c] for c in ("host", "path", "rule", "verdict")) for i in range(len(urls))] == \
        [judged(u) for u in urls]
    assert {r["verdict"] for r in judge_urls(df, rules.where("false"), default="block").collect()} == {"block"}
    assert judge_urls(df.where("false"), rules).count() == 0
    assert judge_urls(df.unionByName(df), rules).count() == 2 * len(urls)


def test_licences(spark):
    mit = ("Copyright (c) 2020 A. Person\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of "
           "this software and associated files, to deal in it.\nThe above copyright notice and this permission notice shall "
           "be included in all copies.\nThe software is provided \"as is\", without warranty of any kind.")
    texts = {
        0: (None, []), 1: ("", []), 2: ("Plain text. Nothing to see.", []), 3: (mit, ["MIT"]),
        4: ("Some words.\nLicensed under the Apache License, Version 2.0.\nMore words.", ["Apache-2.0"]),
        5: ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
        6: ("Released under the MIT License.\nLicensed under CC BY-NC 4.0.", ["MIT", "CC-BY-NC"]),
        7: ("All rights reserved.", ["Proprietary"]), 8: ("# SPDX-License-Identifier: Apache-2.0", ["Apache-2.0"]),
        9: ("The licence question is open, and permission was never asked.", []),
        10: ("licensed under the " * 3000, []),
    }
    df = spark.createDataFrame([(i, t, "x") for i, (t, _) in texts.items()], "doc_id long, text string, licences string")
    got = by_id(scan_licences(df))
    assert {i: r["licences"] for i, r in got.items()} == {i: want for i, (_, want) in texts.items()}
    assert got[3]["sentences"] == ["Copyright", "MitGrant", "MitNotice", "AsIs"]
    assert scan_licences(df.where(F.lit(False))).count() == 0


MIT_TEXT = """MIT License

Copyright (c) 2020 A. Person

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
BSD_TEXT = """Copyright (c) 2020, A. Person
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES.
"""
GPL_NOTICE = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License
along with this program.  If not, see <https://www.gnu.org/licenses/>.
"""
MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
"""


def test_wrapped_licence_texts(spark):
    whole = [(MIT_TEXT, "MIT"), (BSD_TEXT, "BSD-3-Clause"), (GPL_NOTICE, "GPL-3.0"), (MPL_NOTICE, "MPL-2.0"),
             (APACHE_NOTICE, "Apache-2.0"),
             (GPL_NOTICE.replace("Foundation, either version 3", "Foundation; either version 2"), "GPL-2.0")]
    cases = [(text, [name]) for text, name in whole]
    for mark in ("# ", " * ", "// ", ";; ", "REM ", "dnl "):
        cases += [("".join(mark + line + "\r\n" for line in text.splitlines()) + "code()", [name]) for text, name in whole]
    commons = {"Attribution": "CC-BY", "Attribution-ShareAlike": "CC-BY-SA", "Attribution-NoDerivs": "CC-BY-ND",
               "Attribution-NonCommercial": "CC-BY-NC", "Attribution-NonCommercial-ShareAlike": "CC-BY-NC-SA",
               "Attribution-NonCommercial-NoDerivatives": "CC-BY-NC-ND"}
    cases += [(f"This work is licensed under a Creative\nCommons {name} 4.0 International License.", [short])
              for name, short in commons.items()]
    # Notices on lines of their own, without end marks.
    cases += [("A title\nReleased under the MIT License\nLicensed under CC BY 4.0\nby someone", ["MIT", "CC-BY"]),
              ("# SPDX-License-Identifier: MIT\nimport os", ["MIT"]), ("// SPDX-License-Identifier: MIT-0\nx", []),
              ("All rights\nreserved", ["Proprietary"])]
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    got = by_id(scan_licences(df))
    assert [(text, got[i]["licences"]) for i, (text, _) in enumerate(cases)] == cases


ISC_TEXT = """Copyright (c) 2020, A. Person

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES.
"""
BOOST_TEXT = """Permission is hereby granted, free of charge, to any person or organization
obtaining a copy of the software and accompanying documentation covered by
this license (the "Software") to use, reproduce, display and distribute it.
"""
ECLIPSE_NOTICE = """This program and the accompanying materials are made available under the
terms of the Eclipse Public License v. 2.0 which is available at
http://www.eclipse.org/legal/epl-2.0.
"""
ZERO_NOTICE = """To the extent possible under law, A. Person has waived all copyright and
related or neighboring rights to this work.
"""


def test_named_tagged_and_denied_licences(spark):
    cases = [
        (ISC_TEXT, ["ISC"]), (BOOST_TEXT, ["BSL-1.0"]), (ECLIPSE_NOTICE, ["EPL-2.0"]), (ZERO_NOTICE, ["CC0-1.0"]),
        ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]), ("CC0 1.0 Universal", ["CC0-1.0"]),
        ("License: MIT", ["MIT"]), ("License: see the file\nnext line", []), ("This code is GPLv3.", ["GPL-3.0"]),
        ("License :: OSI Approved :: MIT License", ["MIT"]), ("License: GPLv2+", ["GPL-2.0"]),
        ("License: Released under the MIT\nLicense", ["MIT"]), ("a licence: to drive", []),
        ("SPDX: MIT OR Apache-2.0", ["Apache-2.0", "MIT"]),
        ("// SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0) OR BSD-3-Clause\nx",
         ["BSD-3-Clause", "GPL-2.0"]),
        ("/* SPDX-License-Identifier: LGPL-2.1-or-later */", ["LGPL"]), ("SPDX-License-Identifier: BSL-1.1", []),
        ("SPDX-License-Identifier: CC-BY-SA-4.0", ["CC-BY-SA"]), ("SPDX-License-Identifier: AGPL-3.0-only", ["AGPL-3.0"]),
        ("This file is not licensed under the MIT License.", []), ("It isn't released under the GNU GPL.", []),
        ("It is no longer available under the GNU General Public License, version 2.", []),
        ("This file is not licensed under the MIT License but under the Apache License 2.0.", ["Apache-2.0"]),
        ("Not only that: it is licensed under the ISC license.", ["ISC"]), ("We met under the bridge.", []),
    ]
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    got = by_id(scan_licences(df))
    assert [(text, got[i]["licences"]) for i, (text, _) in enumerate(cases)] == cases
