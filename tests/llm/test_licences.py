import os

from rows import SCHEMA, table

from sintonia.llm import licences

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
ZERO = ISC.replace(", provided that the above copyright notice and this permission notice appear in all copies", "")

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

3. Neither the name of {} nor the names of its contributors may be used to endorse or promote products derived from this
software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def test_short_licences_with_usual_titles_and_holders(spark):
    two = BSD[:BSD.index("3. Neither")] + BSD[BSD.index("THIS SOFTWARE IS"):]
    texts = {"The MIT License (MIT)\n\nCopyright (c) 2014 A\n\n" + MIT: "MIT", "# MIT License\n" + MIT: "MIT",
             "ISC License\n\nCopyright 2020 B\n\n" + ISC: "ISC", ISC.replace("AUTHOR", "COPYRIGHT HOLDER"): "ISC",
             "BSD Zero Clause License\n\n" + ZERO: "0BSD", "BSD 2-Clause License\n\n" + two: "BSD-2-Clause",
             "BSD 3-Clause License\n\nCopyright (c) 2019, C\nAll rights reserved.\n\n" + BSD.format("the copyright holder"): "BSD-3-Clause",
             BSD.format("Some Company Inc.").replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* "): "BSD-3-Clause",
             "MIT License": None}
    got = licences.scan(table(spark, [(i, t, *[None] * 6) for i, t in enumerate(texts)])).collect()
    assert {(r["doc_id"], r["licence"], r["whole"]) for r in got} == {
        (i, name, True) for i, name in enumerate(texts.values()) if name}


def test_texts_and_notices(spark):
    texts = [MIT, "The MIT Licence\n\nCopyright (c) 2021 Somebody\n" + MIT.upper(), "MIT License\n\n© 1999 B\n\n" + MIT.replace("\n", " \r\n"),
             "Some text.\nReleased under the MIT Licence.\nMore text.", "This work is licensed under the GNU General Public License, version 3.",
             "We think that the MIT License is fine, and so is GPLv3.", None, "", "Licensed under CC BY-NC 4.0\nLicensed under CC BY-NC 4.0."]
    got = licences.scan(table(spark, [(i, t, *[None] * 6) for i, t in enumerate(texts)]))
    assert {(r["doc_id"], r["licence"], r["whole"], r["places"]) for r in got.collect()} >= {
        (0, "MIT", True, 1), (3, "MIT", False, 1), (4, "GPL-3.0", True, 1)}
    assert {(r["doc_id"], r["licence"]) for r in got.collect()} == {
        (0, "MIT"), (1, "MIT"), (2, "MIT"), (3, "MIT"), (4, "GPL-3.0"), (8, "CC-BY-NC-4.0")}


def test_odd_rows_and_own_licences(spark):
    assert licences.scan(table(spark)).count() == 0
    assert licences.scan(spark.createDataFrame([], SCHEMA)).count() == 0
    own = licences.known(spark, {"house": "Use it as you like, but say so."})
    docs = table(spark, [(1, "USE IT, as you like -- but say so", *[None] * 6)])
    assert [r["licence"] for r in licences.scan(docs, licences=own).collect()] == ["house"]


def test_notices_of_the_documents(spark):
    docs = spark.read.parquet(os.environ["TEST_DATA_DIR"] + "/sf0.01/documents.parquet")
    lines = [line for t, in docs.select("text").collect() for line in set((t or "").split("\n"))]
    want = {"MIT": "Released under the MIT License.", "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
            "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.", "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0."}
    got = {r["licence"]: r["count"] for r in licences.scan(docs).groupBy("licence").count().collect()}
    assert got == {name: lines.count(line) for name, line in want.items()}
