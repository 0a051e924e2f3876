"""Signatures of software, content and font licences, written over lower-case words.

A pattern's words are split by single spaces, as the scanner splits texts: "Version
2.0" reads ``version 2 0``. LIC stands for either spelling of licence, VER for an
optional "version" before a number.
"""

from __future__ import annotations

from typing import NamedTuple


class Signature(NamedTuple):
    """``pattern`` is tried only on texts that hold ``anchor`` and, where a word begins, ``keyword``.

    The greater ``priority`` is the surer sign.
    """

    label: str
    anchor: str
    keyword: str
    pattern: str
    priority: int


NAME, TEXT, GRANT, TAG = 1, 2, 3, 4
CONFIDENCE = {NAME: 0.7, TEXT: 0.85, GRANT: 0.95, TAG: 1.0}

# label | first letters of a word that every such name holds | name in running text
LICENSES = """
0bsd | zero | (?:bsd )?zero clause(?: bsd)?(?: LIC)?
afl-2.1 | academic | academic free LIC VER v?2 1
afl-3.0 | academic | academic free LIC VER v?3 0
agpl-3.0 | affero | (?:gnu )?affero general public LIC(?: VER v?3(?: 0)?)?
apache-1.1 | apache | apache (?:software )?LIC VER v?1 1
apache-2.0 | apache | apache (?:software )?LIC VER v?2(?: 0)?
apache | apache | apache (?:software )?LIC
apsl-2.0 | apple | apple public source LIC(?: VER v?2 0)?
artistic-1.0 | artistic | artistic LIC VER v?1 0
artistic-2.0 | artistic | artistic LIC(?: VER v?2 0)?
beerware | beer | beer ?ware LIC
bsd-2-clause | clause | (?:2|two) clause bsd(?: style)? LIC
bsd-3-clause | clause | (?:3|three) clause bsd(?: style)? LIC
bsd-4-clause | clause | (?:4|four) clause bsd(?: style)? LIC
bsd-2-clause | simplified | (?:simplified|freebsd) bsd LIC
bsd-3-clause | bsd | (?:new|modified|revised) bsd LIC
bsd | bsd | bsd(?: style)? LIC
bsl-1.0 | boost | boost software LIC(?: VER v?1 0)?
busl-1.1 | business | business source LIC(?: VER v?1 1)?
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc0-1.0 | creative | creative commons (?:zero|public domain dedication)
cc-by-1.0 | creative | creative commons attribution VER 1 0
cc-by-2.0 | creative | creative commons attribution VER 2 0
cc-by-2.5 | creative | creative commons attribution VER 2 5
cc-by-3.0 | creative | creative commons attribution VER 3 0
cc-by-4.0 | creative | creative commons attribution(?: VER 4 0)?
cc-by-sa-2.0 | creative | creative commons attribution share ?alike VER 2 0
cc-by-sa-2.5 | creative | creative commons attribution share ?alike VER 2 5
cc-by-sa-3.0 | creative | creative commons attribution share ?alike VER 3 0
cc-by-sa-4.0 | creative | creative commons attribution share ?alike(?: VER 4 0)?
cc-by-nd-3.0 | creative | creative commons attribution no ?deriv(?:ative)?s?(?: works)? VER 3 0
cc-by-nd-4.0 | creative | creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: VER 4 0)?
cc-by-nc-3.0 | creative | creative commons attribution non ?commercial VER 3 0
cc-by-nc-4.0 | creative | creative commons attribution non ?commercial(?: VER 4 0)?
cc-by-nc-sa-3.0 | creative | creative commons attribution non ?commercial share ?alike VER 3 0
cc-by-nc-sa-4.0 | creative | creative commons attribution non ?commercial share ?alike(?: VER 4 0)?
cc-by-nc-nd-3.0 | creative | creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)? VER 3 0
cc-by-nc-nd-4.0 | creative | creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: VER 4 0)?
cddl-1.0 | common | common development and distribution LIC(?: VER v?1 0)?
cddl-1.1 | common | common development and distribution LIC VER v?1 1
cecill-2.1 | cecill | cecill(?: free software)? LIC(?: agreement)?(?: VER v?2 1)?
cpl-1.0 | common | common public LIC(?: VER v?1 0)?
ecl-2.0 | educational | educational community LIC(?: VER v?2 0)?
epl-1.0 | eclipse | eclipse public LIC(?: VER v?1 0)?
epl-2.0 | eclipse | eclipse public LIC VER v?2 0
eupl-1.1 | union | european union public LIC VER v?1 1
eupl-1.2 | union | european union public LIC(?: VER v?1 2)?
fdl-1.1 | documentation | (?:gnu )?free documentation LIC VER v?1 1
fdl-1.2 | documentation | (?:gnu )?free documentation LIC VER v?1 2
fdl-1.3 | documentation | (?:gnu )?free documentation LIC(?: VER v?1 3)?
gpl-1.0 | general | (?:gnu )?general public LIC VER v?1(?: 0)?
gpl-2.0 | general | (?:gnu )?general public LIC VER v?2(?: 0)?
gpl-3.0 | general | (?:gnu )?general public LIC VER v?3(?: 0)?
gpl | general | (?:gnu )?general public LIC
hpnd | historical | historical permission notice and disclaimer
icu | icu | icu LIC
ijg | jpeg | independent jpeg group LIC
ipl-1.0 | ibm | ibm public LIC(?: VER v?1 0)?
isc | isc | isc LIC
lgpl-2.0 | library | (?:gnu )?library general public LIC(?: VER v?2(?: 0)?)?
lgpl-2.1 | lesser | (?:gnu )?lesser general public LIC VER v?2 1
lgpl-3.0 | lesser | (?:gnu )?lesser general public LIC VER v?3(?: 0)?
lgpl | lesser | (?:gnu )?lesser general public LIC
libpng | libpng | libpng LIC
lppl-1.3c | latex | latex project public LIC(?: VER v?1 3c?)?
mit | mit | mit LIC
mit | expat | expat LIC
mit-0 | attribution | mit no attribution LIC
mpl-1.0 | mozilla | mozilla public LIC VER v?1 0
mpl-1.1 | mozilla | mozilla public LIC VER v?1 1
mpl-2.0 | mozilla | mozilla public LIC(?: VER v?2 0)?
ms-pl | microsoft | microsoft public LIC
ms-rl | microsoft | microsoft reciprocal LIC
mulanpsl-2.0 | mulan | mulan permissive software LIC(?: VER v?2)?
ncsa | illinois | university of illinois(?: ncsa)? open source LIC
npl-1.1 | netscape | netscape public LIC(?: VER v?1 1)?
odbl-1.0 | database | (?:open data commons )?open database LIC(?: VER v?1 0)?
odc-by-1.0 | commons | open data commons attribution LIC(?: VER v?1 0)?
ofl-1.1 | font | (?:sil )?open font LIC(?: VER v?1 1)?
ogl-uk-3.0 | government | open government LIC(?: VER v?3 0)?
openldap-2.8 | openldap | openldap public LIC(?: VER v?2 8)?
openssl | openssl | openssl LIC
osl-3.0 | open | open software LIC(?: VER v?3 0)?
pddl-1.0 | dedication | (?:open data commons )?public domain dedication and LIC(?: VER v?1 0)?
php-3.01 | php | php LIC(?: VER v?3 01)?
postgresql | postgresql | postgresql LIC
psf-2.0 | python | python(?: software foundation)? LIC(?: VER v?2)?
qpl-1.0 | q | q public LIC(?: VER v?1 0)?
ruby | ruby | ruby LIC
sleepycat | sleepycat | sleepycat LIC
sspl-1.0 | server | server side public LIC(?: VER v?1)?
sunpl | sun | sun public LIC(?: VER v?1 0)?
unicode-3.0 | unicode | unicode LIC(?: agreement)?(?: v3)?
unlicense | unlicense | unlicense
upl-1.0 | universal | universal permissive LIC(?: VER v?1 0)?
vim | vim | vim LIC
w3c | w3c | w3c software(?: notice and| and document)? LIC
wtfpl | want | do what the f\\w* you want to public LIC
x11 | x11 | x11 LIC
zlib | zlib | zlib(?: libpng)? LIC
zpl-2.1 | zope | zope public LIC(?: VER v?2 1)?
""".strip()

# label | first letters of a word in the passage | passage that only texts of this licence hold
PASSAGES = """
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | endorse | may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display
isc | fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
gpl | redistribute | you can redistribute it and or modify it under the terms of the gnu general public LIC
lgpl | redistribute | you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public LIC
agpl-3.0 | redistribute | you can redistribute it and or modify it under the terms of the gnu affero general public LIC
apache-2.0 | compliance | you may not use this file except in compliance with the LIC
mpl-2.0 | source | this source code form is subject to the terms of the mozilla public LIC
bsl-1.0 | organization | to any person or organization obtaining a copy of the software and accompanying documentation covered by this LIC
zlib | misrepresented | the origin of this software must not be misrepresented
unlicense | unencumbered | this is free and unencumbered software released into the public domain
beerware | beer | you can buy me a beer in return
ofl-1.1 | font | permission is hereby granted free of charge to any person obtaining a copy of the font software
epl-1.0 | accompanying | this program and the accompanying materials are made available under the terms of the eclipse public LIC
public-domain | domain | (?:placed|released|dedicated|dedicate\\w*) (?:in|into|to) the public domain
proprietary | rights | all rights reserved
""".strip()

GRANTED = ("(?:licen[cs]ed|released|distributed|available|published|provided|offered|governed|covered)(?: \\w+)? under"
           "(?: the)?(?: terms(?: and conditions)? of(?: the)?)?(?: a)?")


# A word, or part of one, that every signature needs.
ANCHORS = ("licen", "under", "permi", "redistribut", "creative", "cc0", "reserved", "domain", "advertis", "beer", "misrepresent")


def signatures() -> list[Signature]:
    """Every licence by its name, by a grant under its name or short name, by its tag, and by its own text."""
    found = []
    for line in LICENSES.splitlines():
        label, keyword, name = line.split(" | ")
        short = label.replace("-", " ").replace(".", " ")
        anchor = _anchor(name)
        found += [Signature(label, anchor, keyword, name, NAME), Signature(label, anchor, keyword, f"{GRANTED} {name}", GRANT),
                  Signature(label, "under", short.split()[0] + " ", f"{GRANTED} {short}", GRANT),
                  Signature(label, "licen", "identifier ", f"spdx LIC identifier {short}", TAG)]
    for line in PASSAGES.splitlines():
        label, keyword, passage = line.split(" | ")
        found.append(Signature(label, _anchor(passage), keyword, passage, TEXT))
    spelled = [s._replace(pattern=s.pattern.replace("LIC", "licen[cs]e").replace(" VER", "(?: (?:version|ver|v))?")) for s in found]
    return list(dict.fromkeys(spelled))


def _anchor(pattern: str) -> str:
    return next(a for a in ANCHORS if a in pattern.replace("LIC", "licen"))
