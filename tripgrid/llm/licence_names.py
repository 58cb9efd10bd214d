"""Common licences by SPDX identifier, with the names under which texts state them.

Names are compared as normal text: upper case, marks, the word "version" and a final ".0" make no difference.
"""

from __future__ import annotations

#: Names that state a licence even when they stand alone, as in a heading.
NAMES: dict[str, list[str]] = {
    "MIT": ["MIT License", "The MIT License (MIT)", "MIT License (MIT)", "Expat License"],
    "Apache-2.0": ["Apache License 2.0", "Apache 2.0 License", "Apache Software License 2.0", "Apache License, Version 2.0, January 2004", "Apache-2.0", "Apache-2.0 License"],
    "Apache-1.1": ["Apache License 1.1", "Apache Software License, Version 1.1"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License", "BSD-3-Clause", 'BSD 3-Clause "New" or "Revised" License'],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License", "BSD-2-Clause", 'BSD 2-Clause "Simplified" License'],
    "0BSD": ["Zero-Clause BSD", "BSD Zero Clause License", "Zero-Clause BSD License"],
    "ISC": ["ISC License"],
    "MPL-1.1": ["Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License Version 2.0", "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "EPL 1.0 License"],
    "EPL-2.0": ["Eclipse Public License 2.0", "EPL 2.0 License"],
    "EUPL-1.2": ["European Union Public Licence 1.2", "European Union Public License 1.2", "EUPL 1.2 Licence"],
    "CDDL-1.0": ["Common Development and Distribution License 1.0", "Common Development and Distribution License (CDDL) Version 1.0"],
    "BSL-1.0": ["Boost Software License 1.0", "Boost Software License - Version 1.0 - August 17th, 2003"],
    "Zlib": ["zlib License", "zlib/libpng License"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "WTFPL": ["WTFPL License"],
    "Unlicense": ["The Unlicense", "Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal", "Creative Commons CC0 1.0 Universal", "CC0 1.0 Universal Public Domain Dedication", "CC0 License", "Creative Commons CC0 1.0 Universal License"],
    "OFL-1.1": ["SIL Open Font License 1.1", "SIL Open Font License, Version 1.1 - 26 February 2007"],
    "ODbL-1.0": ["Open Database License 1.0", "Open Data Commons Open Database License (ODbL) v1.0"],
}
#: Sentences of standard notices that state a licence by themselves.
NOTICES: dict[str, list[str]] = {
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at http://www.boost.org/LICENSE_1_0.txt)"],
    "EPL-1.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0 which is available at http://www.eclipse.org/legal/epl-2.0",
    ],
    "0BSD": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "Zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"],
}
#: Licences of which a text states one at most: the first that fits.
FAMILIES: dict[str, str] = {}

for _short, _full, _versions in (
    ("GPL", "General Public License", ("1.0", "2.0", "3.0")), ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
    ("LGPL", "Library General Public License", ("2.0",)), ("AGPL", "Affero General Public License", ("3.0",)),
):
    for _v in _versions:
        _names = [f"{_n} {_v}" for _n in (f"GNU {_full}", f"GNU {_full} ({_short})", f"GNU {_short}", _short, _full)]
        _names += [f"Version {_v} of the GNU {_full}", f"{_short}-{_v} License"]
        _dates = {"GPL1.0": "February 1989", "GPL2.0": "June 1991", "GPL3.0": "29 June 2007", "LGPL2.0": "June 1991", "LGPL2.1": "February 1999", "LGPL3.0": "29 June 2007", "AGPL3.0": "19 November 2007"}
        _free = f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_full}"
        _later, _only = f"{_short}-{_v}-or-later", f"{_short}-{_v}-only"
        NAMES[_later] = [f"{_n} {_or}" for _n in _names for _or in ("or later", "or any later version", "or (at your option) any later version", "or later version", "or newer")]
        NAMES[_only] = [*_names, f"GNU {_full} Version {_v}, {_dates[_short + _v]}", *(f"{_n} only" for _n in _names)]
        NOTICES[_later] = [
            f"{_free} as published by the Free Software Foundation, either version {_v} of the License, or (at your option) any later version",
            f"{_free} as published by the Free Software Foundation, version {_v} of the License, or (at your option) any later version",
        ]
        NOTICES[_only] = [
            f"{_free} as published by the Free Software Foundation, version {_v} of the License",
            f"{_free} as published by the Free Software Foundation, version {_v}",
            f"{_free} version {_v} as published by the Free Software Foundation",
            f"{_free} version {_v} only, as published by the Free Software Foundation",
        ]
        FAMILIES[_later] = FAMILIES[_only] = "gpl" if _later == "GPL-3.0-or-later" else f"{_short}-{_v}"

for _code, _kind in (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    for _v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _kinds = {_kind, _kind.replace("NoDerivatives", "NoDerivs"), _kind.replace("ShareAlike", "Share Alike").replace("NonCommercial", "Non-Commercial")}
        _area = {"4.0": " International", "3.0": " Unported"}.get(_v, " Generic")
        _full_names = [f"Creative Commons {_k} {_v}{_a}" for _k in sorted(_kinds) for _a in ("", _area)]
        _full_names += [f"Creative Commons {_k} ({_c}) {_v}{_a}" for _k in sorted(_kinds) for _c in (_code, f"CC {_code}") for _a in ("", _area)]
        _full_names += [f"CC {_code} {_v}", f"CC {_code} {_v}{_area}", f"Creative Commons {_code} {_v}"]
        NAMES[f"CC-{_code}-{_v}"] = [f"{_n}{_end}" for _n in _full_names for _end in ("", " License", " Public License")]
        NOTICES[f"CC-{_code}-{_v}"] = [f"To view a copy of this license, visit https://creativecommons.org/licenses/{_code.lower()}/{_v}/"]
