"""Signatures of licenses, as patterns over lower-case words joined by single spaces.

A line is ``label: pattern``.  A pattern matches whole words.  Sections run from
the surest evidence to the weakest.
"""

from __future__ import annotations

#: Sentences found only in the text or the notice of a license.
WORDING = """
mit: permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit: the above copyright notice and this permission notice (including the next paragraph )?shall be included in all copies or substantial portions of the software
mit-0: permission is hereby granted free of charge to any person .{0,400}without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided
isc: permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted provided that
0bsd: permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted the software is provided
bsd: redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause: neither the name of .{1,200} nor the names of its contributors may be used to endorse or promote products
bsd-4-clause: all advertising materials mentioning features or use of this software must display the following acknowledgement
apache-2.0: licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
apache-2.0: grant of copyright license subject to the terms and conditions of this license each contributor hereby grants to you
apache-1.1: this product includes software developed by the apache software foundation
gpl: this program is free software you can redistribute it and or modify it under the terms of the gnu general public license
gpl-2.0-or-later: under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version
gpl-3.0-or-later: under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version
gpl-2.0-only: under the terms of the gnu general public license version 2 as published by the free software foundation
gpl-3.0-only: under the terms of the gnu general public license version 3 as published by the free software foundation
lgpl: under the terms of the gnu (lesser|library) general public license as published by the free software foundation
agpl: under the terms of the gnu affero general public license as published by the free software foundation
gfdl: permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
mpl-2.0: this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1: the contents of this file are subject to the mozilla public license version 1 1
epl-1.0: the accompanying materials are made available under the terms of the eclipse public license v1 0
epl-2.0: the accompanying materials are made available under the terms of the eclipse public license 2 0
cddl: the contents of this file are subject to the terms of the common development and distribution license
zlib: altered source versions must be plainly marked as such and must not be misrepresented as being the original software
boost-1.0: permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
unlicense: this is free and unencumbered software released into the public domain
wtfpl: everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed as long as the name is changed
gnu-text: everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed
artistic: the intent of this document is to state the conditions under which a package may be copied
ofl-1.1: this font software is licensed under the sil open font license version 1 1
postgresql: permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
hpnd: permission to use copy modify and distribute this software and its documentation for any purpose (and without fee )?is hereby granted provided that
cc0-1.0: to the extent possible under law .{1,200} has waived all copyright and related or neighboring rights
beerware: as long as you retain this notice you can do whatever you want with this stuff
gutenberg: you may copy it give it away or re use it under the terms of the project gutenberg license
proprietary: no part of this (publication|book|work) may be reproduced
proprietary: this material may not be published broadcast rewritten or redistributed
proprietary: unauthori[sz]ed (copying|use|reproduction) of this (file|work|material|publication) .{0,60}is strictly prohibited
permissive: copying and distribution of this file with or without modification are permitted in any medium without royalty
"""

#: Addresses that name a license, with marks cut to spaces.
ADDRESSES = """
apache-2.0: apache org licenses license 2 0( txt| html)?
apache-2.0: opensource org licenses apache 2 0
mit: opensource org licenses mit( license)?( php)?
mit: mit license org
isc: opensource org licenses isc
bsd-2-clause: opensource org licenses bsd 2 clause
bsd-3-clause: opensource org licenses bsd 3 clause
bsd: opensource org licenses bsd license( php)?
epl-1.0: eclipse org legal epl v10( html)?
epl-2.0: eclipse org legal epl (2 0|v20)( html)?
mpl-1.1: mozilla org mpl( mpl)? 1 1( html| txt)?
mpl-2.0: mozilla org mpl( mpl)? 2 0( html| txt)?
gpl-2.0: gnu org licenses(( old)? licenses)? gpl 2 0( html| txt)?
gpl-3.0: gnu org licenses gpl 3 0( html| txt)?
gpl: gnu org (licenses|copyleft) gpl( html| txt)?
lgpl-2.1: gnu org licenses(( old)? licenses)? lgpl 2 1( html| txt)?
lgpl-3.0: gnu org licenses lgpl 3 0( html| txt)?
lgpl: gnu org (licenses|copyleft) lgpl( html| txt)?
agpl-3.0: gnu org licenses agpl 3 0( html| txt)?
gfdl: gnu org (licenses|copyleft) fdl( html| txt)?
cc0-1.0: creativecommons org publicdomain zero 1 0
public-domain: creativecommons org publicdomain mark 1 0
unlicense: unlicense org
boost-1.0: boost org license 1 0( txt)?
ofl-1.1: scripts sil org ofl
wtfpl: wtfpl net
odbl-1.0: opendatacommons org licenses odbl( 1 0)?
odc-by-1.0: opendatacommons org licenses by( 1 0)?
pddl-1.0: opendatacommons org licenses pddl( 1 0)?
ogl-3.0: nationalarchives gov uk doc open government licence version 3
"""

#: Names with a version.
VERSIONS = """
apache-1.0: apache (software )?licen[sc]e( version| v)? (v)?1 0
apache-1.1: apache (software )?licen[sc]e( version| v)? (v)?1 1
apache-2.0: apache (software )?licen[sc]e( version| v)? (v)?2( 0)?
apache-2.0: apache 2 0( licen[sc]ed?)?
mpl-1.0: mozilla public licen[sc]e( version| v)? (v)?1 0
mpl-1.1: mozilla public licen[sc]e( version| v)? (v)?1 1
mpl-2.0: mozilla public licen[sc]e( version| v)? (v)?2( 0)?
epl-1.0: eclipse public licen[sc]e( version| v)? (v)?1( 0)?
epl-2.0: eclipse public licen[sc]e( version| v)? (v)?2( 0)?
cddl-1.0: common development and distribution licen[sc]e( cddl)?( version| v)? (v)?1 0
cddl-1.1: common development and distribution licen[sc]e( cddl)?( version| v)? (v)?1 1
cpl-1.0: common public licen[sc]e( version| v)? (v)?1 0
eupl-1.1: european union public licen[sc]e( eupl)?( version| v)? (v)?1 1
eupl-1.2: european union public licen[sc]e( eupl)?( version| v)? (v)?1 2
osl-3.0: open software licen[sc]e( version| v)? (v)?3 0
afl-3.0: academic free licen[sc]e( version| v)? (v)?3 0
artistic-1.0: artistic licen[sc]e( version| v)? (v)?1( 0)?
artistic-2.0: artistic licen[sc]e( version| v)? (v)?2( 0)?
boost-1.0: boost software licen[sc]e( version| v)? (v)?1( 0)?
ofl-1.1: (sil )?open font licen[sc]e( version| v)? (v)?1 1
gfdl-1.2: gnu free documentation licen[sc]e( version| v)? (v)?1 2
gfdl-1.3: gnu free documentation licen[sc]e( version| v)? (v)?1 3
bsd-2-clause: (bsd )?(2|two) clause( simplified)?( bsd)? licen[sc]e
bsd-3-clause: (bsd )?(3|three) clause( new| revised| modified)?( bsd)? licen[sc]e
bsd-4-clause: (bsd )?(4|four) clause( original| old)?( bsd)? licen[sc]e
cc0-1.0: cc0( version| v)? (v)?1 0( universal)?
php-3.01: php licen[sc]e( version| v)? (v)?3 01
python-2.0: python (software foundation )?licen[sc]e( version| v)? (v)?2
zpl-2.1: zope public licen[sc]e( version| v)? (v)?2 1
lppl-1.3c: latex project public licen[sc]e( version| v)? (v)?1 3c?
odbl-1.0: open (data commons open )?database licen[sc]e( odbl)?( version| v)? (v)?1 0
ogl-1.0: open government licen[sc]e( version| v)? (v)?1 0
ogl-2.0: open government licen[sc]e( version| v)? (v)?2 0
ogl-3.0: open government licen[sc]e( version| v)? (v)?3 0
openrail-m: (bigscience )?open ?rail m licen[sc]e
sspl-1.0: server side public licen[sc]e( version| v)? (v)?1
busl-1.1: business source licen[sc]e( version| v)? (v)?1 1
elastic-2.0: elastic licen[sc]e( version| v)? (v)?2( 0)?
ms-pl: microsoft public licen[sc]e( ms pl)?
ms-rl: microsoft reciprocal licen[sc]e( ms rl)?
"""

#: Names without a version.
NAMES = """
mit: (the )?(mit|expat) licen[sc]e
mit: mit licen[sc]ed
x11: x11 licen[sc]e
isc: isc licen[sc]e
apache: apache (software )?licen[sc]e
bsd: (new |modified |simplified |revised )?bsd( style)? licen[sc]e
mpl: mozilla public licen[sc]e
epl: eclipse public licen[sc]e
cddl: common development and distribution licen[sc]e
eupl: european union public licen[sc]e
cpl: common public licen[sc]e
osl: open software licen[sc]e
afl: academic free licen[sc]e
artistic: artistic licen[sc]e
boost: boost software licen[sc]e
zlib: zlib( libpng)? licen[sc]e
libpng: libpng licen[sc]e
openssl: openssl licen[sc]e
php: php licen[sc]e
python: python (software foundation )?licen[sc]e
ruby: ruby licen[sc]e
perl: same terms as perl itself licen[sc]e
postgresql: postgresql licen[sc]e
ncsa: university of illinois ncsa open source licen[sc]e
w3c: w3c software( notice and)? licen[sc]e
vim: vim licen[sc]e
wtfpl: do what the fuck you want to public licen[sc]e
unlicense: (the )?unlicense
lppl: latex project public licen[sc]e
ofl: (sil )?open font licen[sc]e
gfdl: (gnu )?free documentation licen[sc]e
gpl: gnu gpl( licen[sc]ed?)?
gpl: gnu general public licen[sc]e
gpl: licen[sc]ed under (the )?gpl
lgpl: gnu lgpl( licen[sc]ed?)?
lgpl: (gnu )?(lesser|library) general public licen[sc]e
agpl: gnu agpl( licen[sc]ed?)?
agpl: (gnu )?affero general public licen[sc]e
odbl: open database licen[sc]e
ogl: open government licen[sc]e
etalab: licence ouverte( open licen[sc]e)?( etalab)?
dl-de: datenlizenz deutschland
sspl: server side public licen[sc]e
busl: business source licen[sc]e
elastic: elastic licen[sc]e
gutenberg: (full )?project gutenberg licen[sc]e
llama: llama (2 |3 |3 1 |3 2 )?community licen[sc]e( agreement)?
cc: creative commons( public)? licen[sc]e
cc: creative commons lizenz
cc: licencia (de )?creative commons
cc: licence creative commons
cc0: cc0
public-domain: (in|into|to) the public domain
public-domain: public domain (work|book|text|dedication|mark)
"""

#: Signs that some terms apply, whatever they are.
NOTICES = """
reserved: (all|some) rights are reserved
reserved: alle rechte vorbehalten
reserved: tous droits réservés
reserved: todos los derechos reservados
copyright: copyright( c| ©)? (19|20)[0-9][0-9]
copyright: (c|©) copyright
named-license: see( the)? (file )?licen[sc]e( txt| md| file)? for (details|more information|terms)
named-license: (licen[sc]ed|released|distributed|published|available) under( the| an?)?( terms of)?( the)?( \\S+){1,6} licen[sc]e
named-license: lizenziert unter
named-license: sous licence
named-license: bajo (la )?licencia
non-commercial: for (personal and )?non ?commercial use only
non-commercial: personal use only .{0,40}licen[sc]e
permission: reproduced (here )?(with|by) permission
permission: used (with|by) permission
end-user: end user licen[sc]e agreement
"""

#: Phrases whose every occurrence is reported, whatever surer sign covers it.
PHRASES = """
cc-by: cc by
gpl: general public license
reserved: all rights reserved
"""


def _gnu() -> list[str]:
    """The GNU licenses' versions, written out and short."""
    lines = []
    for label, name, versions in (
        ("gpl", "general", ("1", "2", "3")), ("lgpl", "(lesser|library) general", ("2", "2 1", "3")), ("agpl", "affero general", ("1", "3")),
    ):
        for version in versions:
            number = version.replace(" ", ".") if " " in version else f"{version}.0"
            point = "" if " " in version else "( 0)?"
            lines.append(f"{label}-{number}-or-later: (gnu )?{name} public licen[sc]e( {label})?( version| v)? (v)?{version}{point} or( at your option)? (any )?later")
            lines.append(f"{label}-{number}: (gnu )?{name} public licen[sc]e( {label})?( version| v)? (v)?{version}{point}")
            lines.append(f"{label}-{number}: (gnu )?{label}( version| v)? ?(v)?{version}{point}")
    return lines


def _creative_commons() -> list[str]:
    """The six Creative Commons licenses and their versions, as address, short and in words."""
    words = {"by": "attribution", "nc": "non ?commercial", "sa": "share ?alike", "nd": "no deriv(ative)?s?( works)?"}
    lines = []
    for parts in ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd"):
        label = f"cc-{parts.replace(' ', '-')}"
        spoken = " ".join(words[part] for part in parts.split())
        for version in ("1 0", "2 0", "2 5", "3 0", "4 0"):
            number = version.replace(" ", ".")
            lines.append(f"{label}-{number}: creativecommons org licenses {parts} {version}")
            lines += [f"{label}-{number}: {short} {parts} (v )?{version}" for short in ("cc", "creative commons")]
            lines.append(f"{label}-{number}: creative commons {spoken}( {version}|( international| unported| generic)?( public)? licen[sc]e( version| v)? {version})")
        lines += [f"{label}: {short} {parts}" for short in ("cc", "creative commons")]
        lines.append(f"{label}: creative commons {spoken}")
    return lines


def _identifiers() -> list[str]:
    """Machine-readable tags, for every label above that has a version and for short names."""
    named = "mit isc 0bsd bsd-2-clause bsd-3-clause apache-2.0 mpl-2.0 epl-2.0 cc0-1.0 unlicense zlib"
    gnu = [f"{name}-{end}" for name in ("gpl-2.0", "gpl-3.0", "lgpl-2.1", "lgpl-3.0", "agpl-3.0") for end in ("only", "or-later")]
    return [f"{label}: spdx license identifier {label.replace('-', ' ').replace('.', ' ')}" for label in [*named.split(), *gnu]]


#: Lines of rules by level, the surest first; what a level's evidence is worth.
LEVELS = (
    (_identifiers() + ADDRESSES.strip().split("\n"), 1.0),
    (WORDING.strip().split("\n"), 0.95),
    ([*VERSIONS.strip().split("\n"), *_gnu(), *_creative_commons()], 0.9),
    (NAMES.strip().split("\n"), 0.7),
    (NOTICES.strip().split("\n"), 0.4),
)
