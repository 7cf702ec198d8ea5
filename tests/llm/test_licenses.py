"""Licence notices: phrases at every place, and templates with their optional and replaceable parts."""

import re

import pytest

from tillhouse.llm import licenses

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR
ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this
software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED
TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def expanded(template):
    """The same template as a pattern over space-separated words."""
    out = ""
    for part in re.findall(r"\[[^\]]*\]|\{\d+\}|[^\s\[\]{}]+", template):
        out += f"(?:{re.escape(part[1:-1])} )?" if part[0] == "[" else f"(?:[^ ]+ ){{0,{part[1:-1]}}}" if part[0] == "{" else re.escape(part) + " "
    return out


def test_automata_equal_patterns():
    words = ["a", "b", "c", "x"]
    templates = ["a b [c] a", "a b {2} c", "a b [a b] {1} [c] b", "a b"]
    from itertools import product

    for t in templates:
        own = licenses.compile_template("t", t)
        for text in product(words, repeat=6):
            hashes = licenses.wd.hash_phrase(" ".join(text)).tolist()
            assert bool(own.accepts(hashes)) == bool(re.match(expanded(t), " ".join(text) + " ")), (t, text)
    with pytest.raises(ValueError):
        licenses.compile_template("t", "a [b] c")


def test_places_in_documents(spark):
    texts = [
        None, "", "MIT License, the mit\nlicense; mit licenses. Apache--License", "mit", "license",
        MIT.replace("this software and", "Some Tool 2 and").replace('(the "Software"), to deal in the Software', "to deal in it"),
        "Permission is hereby granted, free of cost, to any person obtaining a copy", "mit license " * 40000,
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as matches")
    got = {r.doc_id: (r.n_words, [(m.label, m.word, m.notice) for m in r.matches]) for r in licenses.find_licenses(df).collect()}
    assert got[0] == got[1] == (0, []) and got[3] == got[4] == (1, []) and got[6][1] == []
    assert got[2] == (9, [("mit", 0, False), ("mit", 3, False), ("apache", 7, False)])
    assert got[5][1] == [("mit", 0, True)] and len(got[7][1]) == 40000
    assert licenses.find_licenses(df.limit(0)).count() == 0


def test_whole_notices_only(spark):
    creative = "This work is licensed under a Creative Commons Attribution{} License."
    # The altered licence texts are made up for the test.
    cases = [
        (MIT, ["mit"]), (MIT.replace("shall be included", "may be left out"), []), (MIT[:400], []),
        (ISC, ["isc"]), (re.sub(", provided.*copies", "", ISC, flags=re.S), ["0bsd"]), (ISC.replace("appear in all", "appear in some"), []),
        (BSD, ["bsd"]), (re.sub("3. Neither.*permission.", "", BSD, flags=re.S), ["bsd"]), (BSD.replace("must retain", "need not retain"), []),
        (creative.format(" 4.0 International"), ["cc-by"]), (creative.format("-NonCommercial 4.0 International"), ["cc-by-nc"]),
        (creative.format(" 3.0 Unported"), ["cc-by"]), (creative.format("-ShareAlike 4.0 International"), []),
    ]
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: [m.label for m in r.matches if m.notice] for r in licenses.find_licenses(df).collect()}
    assert got == {i: labels for i, (_, labels) in enumerate(cases)}
