"""Templates for common license texts and notices, written in ``token_automata`` markup."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A pattern that identifies a license. ``kind`` is phrase, notice, tag, title or text."""

    label: str
    kind: str
    markup: str


PHRASE_TEMPLATES = (
    Template("mit", "phrase", "under the MIT license"),
    Template("apache-2", "phrase", "Apache License, Version 2"),
    Template("cc-by-nc", "phrase", "CC BY-NC"),
)

_LICENSE = "{{license|licence}}"
_LICENSED_UNDER = "{{licensed|licenced|released|distributed|published|available}} under [[the terms of]]"
_COPYRIGHT = "[[Copyright [[(c)|©]] <<copyright 1-16>> [[All rights reserved.]] ]]"

_SUBLICENSE = "{{sublicense|sublicence|sub-license}}"

_MIT = f"""{_COPYRIGHT}
    Permission is hereby granted, free of charge, to any person obtaining a copy of
    <<work 1-12>> (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, {_SUBLICENSE}, and/or
    sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
    subject to the following conditions: The above copyright notice and this permission notice
    [[(including the next paragraph)]] shall be included in all copies or substantial portions of
    the Software.
    [[THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED]]"""

_ISC_GRANT = f"""{_COPYRIGHT}
    Permission to use, copy, modify, and[[/or]] distribute this software for any purpose with or
    without fee is hereby granted"""
_ISC_CONDITION = """
    provided that the above copyright notice and this permission notice appear in all copies."""
_ISC_DISCLAIMER = """
    THE SOFTWARE IS PROVIDED "AS IS" AND <<holder 1-8>> {{DISCLAIMS|DISCLAIM}} ALL WARRANTIES"""

_BSD_SOURCE = f"""{_COPYRIGHT}
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    <<bullet 0-1>> Redistributions of source code must retain the [[above]] copyright notice, this
    list of conditions and the following disclaimer."""
_BSD_CONDITIONS = f"""{_BSD_SOURCE}
    <<bullet 0-1>> Redistributions in binary form must reproduce the [[above]] copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""
_BSD_ADVERTISING = """
    <<bullet 0-1>> All advertising materials mentioning features or use of this software must
    display the following {{acknowledgement|acknowledgment}}: This product includes software
    developed by <<developer 1-24>>."""
_BSD_ENDORSEMENT = """
    <<bullet 0-1>> {{
        Neither the {{name|names}} of <<organization 1-12>> nor the names of [[its|their|any|the]]
        contributors may
        | The {{name|names}} [[of]] <<organization 1-12>> may not
    }} be used to endorse or promote products derived from this software without specific prior
    written permission."""
_BSD_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED [[BY <<holder 1-12>>]] "AS IS" AND ANY {{EXPRESS|EXPRESSED}} OR
    IMPLIED WARRANTIES"""
_BSD_ENDING = _BSD_ENDORSEMENT + _BSD_DISCLAIMER

_ZLIB = """
    Permission is granted to anyone to use this software for any purpose, including commercial
    applications, and to alter it and redistribute it freely, subject to the following restrictions:
    <<bullet 0-1>> The origin of this software must not be misrepresented; you must not claim that
    you wrote the original software. If you use this software in a product, an
    {{acknowledgment|acknowledgement}} in the product documentation would be appreciated but is not
    required.
    <<bullet 0-1>> Altered source versions must be plainly marked as such, and must not be
    misrepresented as being the original software.
    <<bullet 0-1>> This notice may not be removed or altered from any source distribution."""

_BOOST = """
    [[Boost Software License - Version 1.0 - August 17th, 2003]]
    Permission is hereby granted, free of charge, to any person or organization obtaining a copy of
    the software and accompanying documentation covered by this license (the "Software") to use,
    reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative
    works of the Software, and to permit third-parties to whom the Software is furnished to do so,
    all subject to the following: The copyright notices in the Software and this entire statement,
    including the above license grant, this restriction and the following disclaimer, must be
    included in all copies of the Software, in whole or in part, and all derivative works of the
    Software, unless such copies or derivative works are solely in the form of machine-executable
    object code generated by a source language processor."""

_UNLICENSE = """
    This is free and unencumbered software released into the public domain.
    [[Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software]]"""

_APACHE = f"""{_COPYRIGHT} {_LICENSED_UNDER} the Apache {_LICENSE}, [[Version|v.]] {{{{2|v2}}}}[[.0]]
    [[(the "License"); you may not use this <<work 1-3>> except in compliance with the License.]]"""

_MOZILLA = """
    This Source Code Form is subject to the terms of the Mozilla Public License, {{v.|version}} 2.0.
    [[If a copy of the MPL was not distributed with this file]]"""

_MOZILLA_1 = """
    The contents of this <<work 1-3>> are subject to the Mozilla Public License Version 1.1
    [[(the "License"); you may not use this file except in compliance with the License.]]"""

# GNU license families, with the name, version and date from each full text's header.
_GNU_LICENSES = (
    ("gpl", "General Public", "1", "February 1989"),
    ("gpl", "General Public", "2", "June 1991"),
    ("gpl", "General Public", "3", "29 June 2007"),
    ("lgpl", "{{Library|Lesser}} General Public", "2", "June 1991"),
    ("lgpl", "Lesser General Public", "2.1", "February 1999"),
    ("lgpl", "Lesser General Public", "3", "29 June 2007"),
    ("agpl", "Affero General Public", "3", "19 November 2007"),
    ("gfdl", "Free Documentation", "1.1", "March 2000"),
    ("gfdl", "Free Documentation", "1.2", "November 2002"),
    ("gfdl", "Free Documentation", "1.3", "3 November 2008"),
)

# Creative Commons license elements, mapped from abbreviation to full name.
_CREATIVE_COMMONS_ELEMENTS = {
    "by": "Attribution",
    "nc": "{{NonCommercial|Non-Commercial}}",
    "nd": "{{NoDerivatives|NoDerivs|No Derivatives}}",
    "sa": "{{ShareAlike|Share-Alike}}",
}

# SPDX identifiers, keyed by license label.
_SPDX_IDENTIFIERS = {
    "0bsd": "0BSD",
    "agpl-3": "AGPL-3.0",
    "apache-2": "Apache-2.0",
    "bsd-1-clause": "BSD-1-Clause",
    "bsd-2-clause": "BSD-2-Clause",
    "bsd-3-clause": "BSD-3-Clause",
    "bsd-4-clause": "BSD-4-Clause",
    "bsl-1": "BSL-1.0",
    "cc0": "CC0-1.0",
    "gfdl-1.1": "GFDL-1.1",
    "gfdl-1.2": "GFDL-1.2",
    "gfdl-1.3": "GFDL-1.3",
    "gpl-1": "GPL-1.0",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "isc": "ISC",
    "lgpl-2": "LGPL-2.0",
    "lgpl-2.1": "LGPL-2.1",
    "lgpl-3": "LGPL-3.0",
    "mit": "MIT",
    "mpl-1.1": "MPL-1.1",
    "mpl-2": "MPL-2.0",
    "unlicense": "Unlicense",
    "zlib": "Zlib",
}


def _build_gnu_templates(
    family: str, name: str, version: str, date: str
) -> list[Template]:
    """Build the notice and title templates for a GNU license.

    A version that is a prefix of another (such as 2 and 2.1) needs a suffix to disambiguate it.
    """
    later_clause = "or (at your option) any later version"
    suffix = f"[[of the License]] [[{later_clause}]]"
    if any(
        other[0] == family and other[2].startswith(f"{version}.")
        for other in _GNU_LICENSES
    ):
        suffix = f"{{{{.0 {suffix}|of the License [[{later_clause}]]|{later_clause}|only|or later}}}}"
    notice = f"""
        [[This <<work 1-4>> is free software: you can redistribute it and/or modify it]]
        under [[the terms of]] the GNU {name} {_LICENSE}
        [[as published by the Free Software Foundation]], [[either]]
        {{{{version {version}|v. {version}|v{version}}}}} {suffix}"""
    label = f"{family}-{version}"
    title = f"GNU {name} License, Version {version}, {date}"
    return [Template(label, "notice", notice), Template(label, "title", title)]


def _build_creative_commons_template(elements: str) -> Template:
    """Build the notice template for a Creative Commons license.

    A version or the word "license" must follow the name, so it cannot match a longer name's prefix.
    """
    title = " ".join(
        _CREATIVE_COMMONS_ELEMENTS[element] for element in elements.split("-")
    )
    version = (
        f"{{{{1.0|2.0|2.5|3.0|4.0}}}} [[International|Unported|Generic]] [[{_LICENSE}]]"
    )
    markup = (
        f"{{{{CC {elements}|Creative Commons {title}}}}} {{{{{version}|{_LICENSE}}}}}"
    )
    return Template(
        f"cc-{elements}", "notice", f"[[{_LICENSED_UNDER} [[a|the]] ]] {markup}"
    )


TEMPLATES = (
    *PHRASE_TEMPLATES,
    Template("mit", "text", _MIT),
    Template("isc", "text", f"{_ISC_GRANT}, {_ISC_CONDITION} [[{_ISC_DISCLAIMER}]]"),
    Template("0bsd", "text", f"{_ISC_GRANT}. {_ISC_DISCLAIMER}"),
    Template("bsd-1-clause", "text", _BSD_SOURCE + _BSD_DISCLAIMER),
    Template("bsd-2-clause", "text", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    Template("bsd-3-clause", "text", _BSD_CONDITIONS + _BSD_ENDING),
    Template("bsd-4-clause", "text", _BSD_CONDITIONS + _BSD_ADVERTISING + _BSD_ENDING),
    Template("zlib", "text", _ZLIB),
    Template("bsl-1", "text", _BOOST),
    Template("unlicense", "text", _UNLICENSE),
    Template(
        "mit", "notice", f"{_COPYRIGHT} {_LICENSED_UNDER} [[the|an]] MIT {_LICENSE}"
    ),
    Template("apache-2", "notice", _APACHE),
    Template("apache-2", "title", "Apache License, Version 2.0, January 2004"),
    Template("mpl-1.1", "notice", _MOZILLA_1),
    Template("mpl-1.1", "title", "Mozilla Public License Version 1.1: 1. Definitions"),
    Template("mpl-2", "notice", _MOZILLA),
    Template("mpl-2", "title", "Mozilla Public License Version 2.0: 1. Definitions"),
    *[template for row in _GNU_LICENSES for template in _build_gnu_templates(*row)],
    *map(
        _build_creative_commons_template,
        ["by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"],
    ),
    Template("cc0", "notice", "CC0 1.0 [[Universal]] [[Public Domain Dedication]]"),
    Template(
        "all-rights-reserved",
        "notice",
        "[[Copyright [[(c)|©]] <<copyright 1-16>>]] All rights reserved",
    ),
    *[
        Template(label, "tag", f"SPDX-License-Identifier: {identifier}")
        for label, identifier in _SPDX_IDENTIFIERS.items()
    ],
)
