"""The rules that license notices are recognised by.

Texts are matched as lower-case words with single spaces between them, so
``GPL-3.0`` reads ``gpl 3 0`` and a link reads as the words of its address.  A
rule begins with the plain letters that a text must hold for the rule to be
tried at all.  For each license there are its full names, its short names and
its links.  A name after words such as "licensed under", or
after the tag that source files carry, is a grant of its own.
"""

from __future__ import annotations

import re
from typing import NamedTuple

#: How sure a detection is, by kind; a surer one suppresses those inside it.
MENTION, NAME, GRANT = 1, 2, 3
CONFIDENCE = {MENTION: 0.5, NAME: 0.8, GRANT: 1.0}

#: Phrases that name a family of licenses without a version.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_V = "(?:version |v )?"
_L = "licen[cs]e"

#: label: (full names, short names, links)
LICENSES: dict[str, tuple[list[str], list[str], list[str]]] = {
    "gpl-1.0": ([rf"gnu general public {_L} {_V}1(?: 0)?"], ["gpl ?v?1(?: 0)?"], ["gnu org licenses old licenses gpl 1 0"]),
    "gpl-2.0": ([rf"gnu general public {_L} (?:as published by the free software foundation )?(?:either )?{_V}2(?: 0)?(?: only)?", "gnu gpl (?:version |v )?2"], ["gpl ?v?2(?: 0)?(?: only)?"], ["gnu org licenses (?:old licenses )?gpl 2 0", "opensource org licenses gpl 2 0"]),
    "gpl-2.0-or-later": ([rf"gnu general public {_L} (?:as published by the free software foundation )?(?:either )?{_V}2 (?:of the {_L} )?or (?:at your option )?any later version"], ["gpl ?v?2(?: 0)? or later"], []),
    "gpl-3.0": ([rf"gnu general public {_L} (?:as published by the free software foundation )?(?:either )?{_V}3(?: 0)?(?: only)?", "gnu gpl (?:version |v )?3"], ["gpl ?v?3(?: 0)?(?: only)?"], ["gnu org licenses gpl 3 0", "opensource org licenses gpl 3 0"]),
    "gpl-3.0-or-later": ([rf"gnu general public {_L} (?:as published by the free software foundation )?(?:either )?{_V}3 (?:of the {_L} )?or (?:at your option )?any later version"], ["gpl ?v?3(?: 0)? or later"], []),
    "lgpl-2.0": ([rf"gnu library general public {_L}(?: {_V}2(?: 0)?)?"], ["lgpl ?v?2 0"], ["gnu org licenses old licenses lgpl 2 0"]),
    "lgpl-2.1": ([rf"gnu lesser general public {_L} {_V}2 1"], ["lgpl ?v?2 1"], ["gnu org licenses (?:old licenses )?lgpl 2 1"]),
    "lgpl-3.0": ([rf"gnu lesser general public {_L} {_V}3(?: 0)?"], ["lgpl ?v?3(?: 0)?"], ["gnu org licenses lgpl 3 0"]),
    "lgpl": ([rf"gnu lesser general public {_L}", rf"lesser general public {_L}"], ["lgpl"], ["gnu org copyleft lesser", "gnu org licenses lgpl"]),
    "agpl-3.0": ([rf"gnu affero general public {_L}(?: {_V}3(?: 0)?)?", rf"affero general public {_L}"], ["agpl(?: ?v?3(?: 0)?)?"], ["gnu org licenses agpl 3 0"]),
    "gfdl-1.1": ([rf"gnu free documentation {_L} {_V}1 1"], ["gfdl 1 1"], ["gnu org licenses old licenses fdl 1 1"]),
    "gfdl-1.2": ([rf"gnu free documentation {_L} {_V}1 2"], ["gfdl 1 2"], ["gnu org licenses old licenses fdl 1 2"]),
    "gfdl-1.3": ([rf"gnu free documentation {_L} {_V}1 3"], ["gfdl 1 3"], ["gnu org licenses fdl 1 3"]),
    "gfdl": ([rf"gnu free documentation {_L}"], ["gfdl"], ["gnu org copyleft fdl"]),
    "apache-1.0": ([rf"apache (?:software )?{_L} {_V}1 0"], ["apache 1 0"], ["apache org licenses license 1 0"]),
    "apache-1.1": ([rf"apache (?:software )?{_L} {_V}1 1"], ["apache 1 1"], ["apache org licenses license 1 1"]),
    "apache-2.0": ([rf"apache (?:software )?{_L} {_V}2(?: 0)?"], ["apache ?v?2(?: 0)?", "asl 2 0"], ["apache org licenses license 2 0", "opensource org licenses apache 2 0"]),
    "mit": ([rf"mit {_L}", rf"mit expat {_L}", rf"expat {_L}", "permission is hereby granted free of charge to any person obtaining a copy of this software"], ["spdx license identifier mit"], ["opensource org licenses mit"]),
    "mit-0": ([rf"mit no attribution(?: {_L})?"], ["mit 0"], ["opensource org licenses mit 0"]),
    "x11": ([rf"x11 {_L}"], ["spdx license identifier x11"], ["xfree86 org 3 3 6 copyright2"]),
    "isc": ([rf"isc {_L}", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"], ["spdx license identifier isc"], ["opensource org licenses isc"]),
    "0bsd": ([rf"bsd zero clause {_L}", rf"zero clause bsd(?: {_L})?"], ["0bsd"], ["opensource org licenses 0bsd"]),
    "bsd-2-clause": ([rf"bsd 2 clause {_L}", rf"simplified bsd {_L}", rf"freebsd {_L}", rf"two clause bsd(?: {_L})?"], ["bsd 2 clause", "2 clause bsd"], ["opensource org licenses bsd 2 clause"]),
    "bsd-3-clause": ([rf"bsd 3 clause {_L}", rf"revised bsd {_L}", rf"modified bsd {_L}", rf"new bsd {_L}", rf"three clause bsd(?: {_L})?"], ["bsd 3 clause", "3 clause bsd"], ["opensource org licenses bsd 3 clause"]),
    "bsd-4-clause": ([rf"bsd 4 clause {_L}", rf"original bsd {_L}", "all advertising materials mentioning features or use of this software must display"], ["bsd 4 clause", "4 clause bsd"], ["directory fsf org wiki license bsd 4clause"]),
    "bsd": ([rf"bsd (?:style )?{_L}", rf"berkeley software distribution {_L}", "redistribution and use in source and binary forms with or without modification are permitted"], ["spdx license identifier bsd"], ["opensource org licenses bsd license"]),
    "mpl-1.0": ([rf"mozilla public {_L} {_V}1 0"], ["mpl 1 0"], ["mozilla org mpl mpl 1 0"]),
    "mpl-1.1": ([rf"mozilla public {_L} {_V}1 1"], ["mpl 1 1"], ["mozilla org mpl mpl 1 1", "mozilla org en us mpl 1 1"]),
    "mpl-2.0": ([rf"mozilla public {_L} {_V}2(?: 0)?"], ["mpl ?v?2(?: 0)?"], ["mozilla org (?:en us )?mpl 2 0"]),
    "mpl": ([rf"mozilla public {_L}"], ["spdx license identifier mpl"], ["mozilla org mpl"]),
    "epl-1.0": ([rf"eclipse public {_L} {_V}1(?: 0)?"], ["epl ?v?1(?: 0)?"], ["eclipse org legal epl v10"]),
    "epl-2.0": ([rf"eclipse public {_L} {_V}2(?: 0)?"], ["epl ?v?2(?: 0)?"], ["eclipse org legal epl (?:v20|2 0)"]),
    "edl-1.0": ([rf"eclipse distribution {_L}(?: {_V}1 0)?"], ["edl 1 0"], ["eclipse org org documents edl v10"]),
    "cddl-1.0": ([rf"common development and distribution {_L}(?: {_V}1 0)?"], ["cddl(?: 1 0)?"], ["opensource org licenses cddl 1 0"]),
    "cddl-1.1": ([rf"common development and distribution {_L} {_V}1 1"], ["cddl 1 1"], ["glassfish java net public cddl gpl 1 1"]),
    "cpl-1.0": ([rf"common public {_L}(?: {_V}1 0)?"], ["cpl 1 0"], ["opensource org licenses cpl1 0"]),
    "ipl-1.0": ([rf"ibm public {_L}(?: {_V}1 0)?"], ["ipl 1 0"], ["opensource org licenses ibmpl"]),
    "cpal-1.0": ([rf"common public attribution {_L}(?: {_V}1 0)?"], ["cpal(?: 1 0)?"], ["opensource org licenses cpal 1 0"]),
    "eupl-1.1": ([rf"european union public licen[cs]e {_V}1 1"], ["eupl ?v?1 1"], ["opensource org licenses eupl 1 1"]),
    "eupl-1.2": ([rf"european union public licen[cs]e(?: {_V}1 2)?"], ["eupl(?: ?v?1 2)?"], ["opensource org licenses eupl 1 2", "joinup ec europa eu software page eupl"]),
    "artistic-1.0": ([rf"artistic {_L} {_V}1(?: 0)?"], ["artistic 1 0"], ["opensource org licenses artistic 1 0"]),
    "artistic-2.0": ([rf"artistic {_L} {_V}2(?: 0)?"], ["artistic 2 0"], ["opensource org licenses artistic 2 0"]),
    "artistic": ([rf"artistic {_L}"], ["spdx license identifier artistic"], ["dev perl org licenses artistic"]),
    "zlib": ([rf"zlib (?:libpng )?{_L}", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"], ["spdx license identifier zlib"], ["opensource org licenses zlib"]),
    "libpng": ([rf"libpng {_L}", rf"png reference library {_L}"], ["libpng 2 0"], ["libpng org pub png src libpng license"]),
    "bsl-1.0": ([rf"boost software {_L}(?: {_V}1 0)?"], ["bsl 1 0"], ["boost org license 1 0"]),
    "busl-1.1": ([rf"business source {_L}(?: {_V}1 1)?"], ["busl 1 1"], ["mariadb com bsl11"]),
    "sspl-1.0": ([rf"server side public {_L}(?: {_V}1)?"], ["sspl(?: ?v?1(?: 0)?)?"], ["mongodb com licensing server side public license"]),
    "elastic-2.0": ([rf"elastic {_L}(?: {_V}2(?: 0)?)?"], ["elv2", "elastic 2 0"], ["elastic co licensing elastic license"]),
    "unlicense": (["unlicense", "this is free and unencumbered software released into the public domain"], ["spdx license identifier unlicense"], ["unlicense org"]),
    "wtfpl": ([r"do what the (?:fuck|f ck) you want to public license"], ["wtfpl"], ["wtfpl net", "sam zoy org wtfpl"]),
    "cc0-1.0": (["cc0 (?:1 0 )?universal", "creative commons zero", "creative commons cc0"], ["cc0(?: 1 0)?", "cc zero"], ["creativecommons org publicdomain zero 1 0"]),
    "public-domain": (["public domain dedication", "released (?:in|into) the public domain", "dedicated to the public domain", "placed in the public domain"], ["is in the public domain"], ["creativecommons org publicdomain mark 1 0"]),
    "cc-by-1.0": ([rf"creative commons attribution {_V}1 0"], ["cc by 1 0"], ["creativecommons org licenses by 1 0"]),
    "cc-by-2.0": ([rf"creative commons attribution {_V}2 0"], ["cc by 2 0"], ["creativecommons org licenses by 2 0"]),
    "cc-by-2.5": ([rf"creative commons attribution {_V}2 5"], ["cc by 2 5"], ["creativecommons org licenses by 2 5"]),
    "cc-by-3.0": ([rf"creative commons attribution {_V}3 0"], ["cc by 3 0"], ["creativecommons org licenses by 3 0"]),
    "cc-by-4.0": ([rf"creative commons attribution {_V}4 0"], ["cc by 4 0"], ["creativecommons org licenses by 4 0"]),
    "cc-by": ([rf"creative commons attribution(?: {_L})?"], ["ccby"], ["creativecommons org licenses by"]),
    "cc-by-sa-2.0": ([rf"creative commons attribution share ?alike {_V}2 0"], ["cc by sa 2 0"], ["creativecommons org licenses by sa 2 0"]),
    "cc-by-sa-2.5": ([rf"creative commons attribution share ?alike {_V}2 5"], ["cc by sa 2 5"], ["creativecommons org licenses by sa 2 5"]),
    "cc-by-sa-3.0": ([rf"creative commons attribution share ?alike {_V}3 0"], ["cc by sa 3 0"], ["creativecommons org licenses by sa 3 0"]),
    "cc-by-sa-4.0": ([rf"creative commons attribution share ?alike {_V}4 0"], ["cc by sa 4 0"], ["creativecommons org licenses by sa 4 0"]),
    "cc-by-sa": (["creative commons attribution share ?alike"], ["cc by sa"], ["creativecommons org licenses by sa"]),
    "cc-by-nc-3.0": ([rf"creative commons attribution non ?commercial {_V}3 0"], ["cc by nc 3 0"], ["creativecommons org licenses by nc 3 0"]),
    "cc-by-nc-4.0": ([rf"creative commons attribution non ?commercial {_V}4 0"], ["cc by nc 4 0"], ["creativecommons org licenses by nc 4 0"]),
    "cc-by-nc": (["creative commons attribution non ?commercial"], ["cc by nc"], ["creativecommons org licenses by nc"]),
    "cc-by-nd-3.0": ([rf"creative commons attribution no ?deriv(?:s|atives|ative works) {_V}3 0"], ["cc by nd 3 0"], ["creativecommons org licenses by nd 3 0"]),
    "cc-by-nd-4.0": ([rf"creative commons attribution no ?deriv(?:s|atives|ative works) {_V}4 0"], ["cc by nd 4 0"], ["creativecommons org licenses by nd 4 0"]),
    "cc-by-nd": (["creative commons attribution no ?deriv(?:s|atives|ative works)"], ["cc by nd"], ["creativecommons org licenses by nd"]),
    "cc-by-nc-sa-3.0": ([rf"creative commons attribution non ?commercial share ?alike {_V}3 0"], ["cc by nc sa 3 0"], ["creativecommons org licenses by nc sa 3 0"]),
    "cc-by-nc-sa-4.0": ([rf"creative commons attribution non ?commercial share ?alike {_V}4 0"], ["cc by nc sa 4 0"], ["creativecommons org licenses by nc sa 4 0"]),
    "cc-by-nc-sa": (["creative commons attribution non ?commercial share ?alike"], ["cc by nc sa"], ["creativecommons org licenses by nc sa"]),
    "cc-by-nc-nd-3.0": ([rf"creative commons attribution non ?commercial no ?deriv(?:s|atives|ative works) {_V}3 0"], ["cc by nc nd 3 0"], ["creativecommons org licenses by nc nd 3 0"]),
    "cc-by-nc-nd-4.0": ([rf"creative commons attribution non ?commercial no ?deriv(?:s|atives|ative works) {_V}4 0"], ["cc by nc nd 4 0"], ["creativecommons org licenses by nc nd 4 0"]),
    "cc-by-nc-nd": (["creative commons attribution non ?commercial no ?deriv(?:s|atives|ative works)"], ["cc by nc nd"], ["creativecommons org licenses by nc nd"]),
    "odbl-1.0": ([rf"open database {_L}(?: {_V}1 0)?", rf"open data commons open database {_L}"], ["odbl(?: 1 0)?"], ["opendatacommons org licenses odbl"]),
    "odc-by-1.0": ([rf"open data commons attribution {_L}(?: {_V}1 0)?"], ["odc by(?: 1 0)?"], ["opendatacommons org licenses by"]),
    "pddl-1.0": ([rf"open data commons public domain dedication and {_L}"], ["pddl(?: 1 0)?"], ["opendatacommons org licenses pddl"]),
    "ogl-uk-3.0": ([rf"open government {_L}(?: {_V}3 0)?"], ["ogl ?v?3(?: 0)?", "ogl uk 3 0"], ["nationalarchives gov uk doc open government licence"]),
    "psf-2.0": ([rf"python software foundation {_L}(?: {_V}2)?", rf"psf {_L}"], ["psf 2 0"], ["docs python org 3 license", "python org psf license"]),
    "php-3.01": ([rf"php {_L}(?: {_V}3 01)?"], ["php 3 01"], ["php net license 3 01"]),
    "ruby": ([rf"ruby {_L}"], ["spdx license identifier ruby"], ["ruby lang org en about license"]),
    "postgresql": ([rf"postgresql {_L}"], ["spdx license identifier postgresql"], ["postgresql org about licence"]),
    "openssl": ([rf"openssl {_L}"], ["spdx license identifier openssl"], ["openssl org source license"]),
    "ofl-1.1": ([rf"sil open font {_L}(?: {_V}1 1)?", rf"open font {_L}(?: {_V}1 1)?"], ["ofl(?: ?v?1 1)?"], ["scripts sil org ofl", "openfontlicense org"]),
    "ubuntu-font-1.0": ([rf"ubuntu font licen[cs]e(?: {_V}1 0)?"], ["ufl 1 0"], ["font ubuntu com licence"]),
    "w3c": ([rf"w3c software (?:notice )?(?:and )?{_L}"], ["spdx license identifier w3c"], ["w3 org consortium legal 2002 copyright software"]),
    "ms-pl": ([rf"microsoft public {_L}"], ["ms pl"], ["opensource org licenses ms pl"]),
    "ms-rl": ([rf"microsoft reciprocal {_L}"], ["ms rl"], ["opensource org licenses ms rl"]),
    "afl-3.0": ([rf"academic free {_L}(?: {_V}3 0)?"], ["afl 3 0"], ["opensource org licenses afl 3 0"]),
    "osl-3.0": ([rf"open software {_L}(?: {_V}3 0)?"], ["osl 3 0"], ["opensource org licenses osl 3 0"]),
    "qpl-1.0": ([rf"q public {_L}(?: {_V}1 0)?"], ["qpl(?: 1 0)?"], ["opensource org licenses qpl 1 0"]),
    "ncsa": ([rf"university of illinois ncsa open source {_L}", rf"ncsa open source {_L}"], ["spdx license identifier ncsa"], ["opensource org licenses ncsa"]),
    "openrail": ([rf"open rail m? ?{_L}", rf"creativeml open rail m"], ["openrail(?: m)?"], ["huggingface co spaces compvis stable diffusion license"]),
    "llama-2": ([rf"llama 2 community {_L}(?: agreement)?"], ["spdx license identifier llama 2"], ["ai meta com llama license"]),
    "all-rights-reserved": (["all rights reserved"], ["no part of this (?:book|publication|work|document) may be reproduced"], []),
}

_GRANT = (
    "(?:spdx license identifier |(?:dual )?(?:licen[cs]ed|released|distributed|published|available|covered|provided|offered|redistribute it and or modify it)"
    " (?:under|by) (?:the )?(?:terms (?:and conditions )?of )?(?:the )?(?:a )?)"
)


class Rule(NamedTuple):
    """``keyword`` gates ``pattern``; of equal detections the rule of lower ``number`` counts."""

    number: int
    keyword: str
    pattern: str
    label: str
    kind: int
    is_phrase: bool


def _keyword(pattern: str) -> str:
    """The plain letters that a pattern begins with."""
    plain = re.match(r"[a-z0-9 ]*", pattern)[0]
    return plain[:-1] if pattern[len(plain) : len(plain) + 1] == "?" else plain


def license_rules() -> list[Rule]:
    """All rules in order: family phrases, then each license's grants, names, links and short names."""
    rules = [(phrase, phrase, label, NAME, True) for phrase, label in PHRASES.items()]
    for label, (names, shorts, links) in LICENSES.items():
        for pattern in names:
            rules.append((_keyword(pattern), _GRANT + f"(?:{pattern})", label, GRANT, False))
        for kind, patterns in ((NAME, names + links), (MENTION, shorts)):
            rules += [(_keyword(pattern), pattern, label, kind, False) for pattern in patterns]
        for pattern in shorts:
            rules.append((_keyword(pattern), _GRANT + f"(?:{pattern})", label, GRANT, False))
    return [Rule(number, key.strip(), *rest) for number, (key, *rest) in enumerate(rules)]
