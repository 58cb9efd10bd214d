"""Licences found in their own texts and in the sentences by which projects state them."""

from __future__ import annotations

from tripgrid.llm.licences import licences

MIT = """\
The MIT License (MIT)

Copyright (c) 2020 Somebody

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
BSD_2 = """\
Copyright (c) 2020, Somebody

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_3 = BSD_2 + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
ISC = """\
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE.
"""
APACHE_HEADING = """\
                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION

   1. Definitions.
"""
APACHE_NOTICE = """\
   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
   You may obtain a copy of the License at

       http://www.apache.org/licenses/LICENSE-2.0
"""
GPL_HEADING = """\
                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>
"""
EITHER = """\
Licensed under either of

 * Apache License, Version 2.0
   ([LICENSE-APACHE](LICENSE-APACHE) or http://www.apache.org/licenses/LICENSE-2.0)
 * MIT license
   ([LICENSE-MIT](LICENSE-MIT) or http://opensource.org/licenses/MIT)

at your option.
"""


def found(spark, texts):
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    by_id = {row.doc_id: row.licences for row in licences(docs).collect()}
    return {text: by_id[i] for i, text in enumerate(texts)}


def test_texts_of_licences(spark):
    wanted = {
        MIT: ["MIT"], BSD_2: ["BSD-2-Clause"], BSD_3: ["BSD-3-Clause"], ISC: ["ISC"], APACHE_HEADING: ["Apache-2.0"],
        APACHE_NOTICE: ["Apache-2.0"], GPL_HEADING: ["GPL-3.0-only"], EITHER: ["MIT", "Apache-2.0"],
    }
    assert found(spark, wanted) == wanted


def test_sentences_that_state_licences(spark):
    wanted = {
        "Code released under the MIT License.": ["MIT"],
        "Licensed under the MIT license (see LICENSE).": ["MIT"],
        "Distributed under the MIT license, see LICENSE.": ["MIT"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["MIT", "Apache-2.0"],
        "Foo is dual-licensed under the MIT License and the BSD 3-Clause License.": ["MIT", "BSD-3-Clause"],
        "The source code is licensed under the GPLv3 or later.": ["GPL-3.0-or-later"],
    }
    assert found(spark, wanted) == wanted


def test_sentences_that_deny_or_doubt_a_licence(spark):
    texts = [
        "This is not licensed under the MIT License.", "This isn't licensed under the MIT License.", "Not released under the MIT License.",
        "It is not licensed under the MIT License or Apache License 2.0.", "Nothing here is released under the MIT License.",
        "Foo was once released under the MIT License.", "It may be distributed under the MIT License.",
    ]
    assert found(spark, texts) == {text: [] for text in texts}
