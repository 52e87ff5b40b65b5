"""License detection rules: SPDX tags, distinctive license text, URLs and names.

Patterns run on normalized text (lowercase, single-spaced, no punctuation), so ``GPL-2.0+`` becomes ``gpl 2 0``. They
match whole words only. Each entry is a label, the keywords that every match must contain, and the pattern. Labels are
lowercase SPDX identifiers where one exists, without the version if the text does not specify it.
"""

import re
from typing import NamedTuple


class RuleKind(NamedTuple):
    name: str
    priority: int
    confidence: float


class Rule(NamedTuple):
    """A detection rule. Rules without a label report no license and only suppress overlapping matches."""

    label: str | None
    kind: RuleKind
    keywords: tuple[str, ...]
    pattern: str


VETO = RuleKind("veto", 7, 0.0)
TAG = RuleKind("tag", 6, 1.0)
TEXT = RuleKind("text", 5, 0.98)
URL = RuleKind("url", 4, 0.9)
NAME = RuleKind("name", 3, 0.75)
PHRASE = RuleKind("phrase", 2, 0.6)
HINT = RuleKind("hint", 1, 0.3)

# License categories, from least to most restrictive, mapped to their label prefixes.
TERMS = {
    "public-domain": "cc0|public-domain|unlicense|pddl|wtfpl|0bsd|mit-0|blessing",
    "permissive": (
        "mit|x11|isc|bsd|apache|zlib|libpng|bsl|psf|php|ruby|perl|artistic|afl|ecl|ncsa|postgresql|openssl|curl|upl|"
        "unicode|w3c|ms-pl|json|beerware|hpnd|ntp|ftl|ijg|blueoak|mulanpsl|zpl|cecill-b|odc-by|ogl|etalab|dl-de|"
        "cdla-permissive|cc-by(?!-(?:nc|nd|sa))"
    ),
    "weak-copyleft": "lgpl|mpl|epl|cpl|cddl|ms-rl|apsl|ofl|lppl|cecill-c",
    "copyleft": "gpl|agpl|gfdl|eupl|osl|cecill|odbl|cc-by-sa|lal|sleepycat|qpl|cdla-sharing",
    "restricted": "cc-by-nc|cc-by-nd|busl|sspl|elastic|polyform|commons-clause|openrail|non-commercial",
    "proprietary": "reserved|proprietary|eula|no-mining",
}
_TERMS_PATTERNS = {
    terms: re.compile(f"(?:{labels})(?:-|$)") for terms, labels in TERMS.items()
}

LICENSE = "licen[cs]e"
VERSION = "(?:version |ver |v |v)?"
V1, V2, V3 = (f"{VERSION}{major}(?: 0)?" for major in (1, 2, 3))
SPDX = f"spdx {LICENSE} identifier"
GPL = f"(?:gnu )?general public {LICENSE}(?: gpl)?"
LGPL = f"(?:gnu )?(?:lesser|library) general public {LICENSE}(?: lgpl)?"
AGPL = f"(?:gnu )?affero general public {LICENSE}(?: agpl)?"
FSF = "as published by the free software foundation(?: either)?"
CC = "creative commons(?: licen[cs]e)?"
NC = "non ?commercial"
ND = "no ?deriv(?:s|atives|ative works)"
SA = "share ?alike"
OSI = "opensource org licenses?"

# Phrases such as "licensed under" that distinguish a license grant from a mere mention of the license that follows.
GRANT = (
    "(?:licen[cs]ed|released|distributed|published|available|provided|offered|shared|covered|governed) (?:under|by)"
    "(?: the terms(?: and conditions)? of)?(?: (?:the|an?))?"
)
GRANTED_CONFIDENCE = 0.95

# False positives: negations and unrelated terms that share a name with a license.
_VETOES = [
    (
        None,
        "not under",
        r"not (?:licen[cs]ed|released|distributed|available) under(?: (?:the|an?))?(?: gnu)? \S+",
    ),
    (
        None,
        "longer under",
        r"no longer (?:licen[cs]ed|released|available) under(?: (?:the|an?))?(?: gnu)? \S+",
    ),
    (None, "incompatible", r"incompatible with(?: the)?(?: gnu)? \S+"),
    (None, "domain not", "not(?: yet)?(?: in)?(?: the)? public domain"),
    (
        None,
        "domain public",
        "public domain (?:names?|registry|controllers?|suffix(?:es)?)",
    ),
    (None, "cc by", r"\d+ cc by (?:mouth|injection|infusion|volume)"),
    (None, "cc by", "cc by (?:e ?mail|default|mistake|accident)"),
    (None, "gpl", "(?:carburant|essence|voiture|moteur|impianto|benzina) gpl"),
    (None, "mit", "mit licen[cs]e plates?"),
]

_TAGS = [
    ("mit", "spdx mit", f"{SPDX} mit"),
    ("mit-0", "spdx mit", f"{SPDX} mit 0"),
    ("isc", "spdx isc", f"{SPDX} isc"),
    ("0bsd", "spdx 0bsd", f"{SPDX} 0bsd"),
    ("bsd-2-clause", "spdx bsd", f"{SPDX} bsd 2 clause(?: patent| views)?"),
    ("bsd-3-clause", "spdx bsd", f"{SPDX} bsd 3 clause(?: clear)?"),
    ("bsd-4-clause", "spdx bsd", f"{SPDX} bsd 4 clause(?: uc)?"),
    ("apache-2.0", "spdx apache", f"{SPDX} apache 2 0(?: with llvm exception)?"),
    (
        "gpl-2.0",
        "spdx gpl",
        f"{SPDX} gpl 2 0(?: only| or later)?(?: with linux syscall note)?",
    ),
    ("gpl-3.0", "spdx gpl", f"{SPDX} gpl 3 0(?: only| or later)?"),
    ("lgpl-2.0", "spdx lgpl", f"{SPDX} lgpl 2 0(?: only| or later)?"),
    ("lgpl-2.1", "spdx lgpl", f"{SPDX} lgpl 2 1(?: only| or later)?"),
    ("lgpl-3.0", "spdx lgpl", f"{SPDX} lgpl 3 0(?: only| or later)?"),
    ("agpl-3.0", "spdx agpl", f"{SPDX} agpl 3 0(?: only| or later)?"),
    ("mpl-2.0", "spdx mpl", f"{SPDX} mpl 2 0(?: no copyleft exception)?"),
    ("epl-1.0", "spdx epl", f"{SPDX} epl 1 0"),
    ("epl-2.0", "spdx epl", f"{SPDX} epl 2 0"),
    ("eupl", "spdx eupl", f"{SPDX} eupl 1 [012]"),
    ("cddl", "spdx cddl", f"{SPDX} cddl 1 [01]"),
    ("bsl-1.0", "spdx bsl", f"{SPDX} bsl 1 0"),
    ("busl-1.1", "spdx busl", f"{SPDX} busl 1 1"),
    ("zlib", "spdx zlib", f"{SPDX} zlib"),
    ("unlicense", "spdx unlicense", f"{SPDX} unlicense"),
    ("proprietary", "spdx", f"{SPDX} (?:unlicensed|licenseref proprietary)"),
    ("cc0", "spdx cc0", f"{SPDX} cc0 1 0"),
    ("cc-by", "spdx cc", f"{SPDX} cc by [1-4] [05]"),
    ("cc-by-sa", "spdx cc", f"{SPDX} cc by sa [1-4] [05]"),
    ("ofl", "spdx ofl", f"{SPDX} ofl 1 [01]"),
]

# Excerpts from license texts and their standard headers.
_TEXTS = [
    (
        "mit",
        "hereby obtaining",
        "permission is hereby granted free of charge to any person obtaining a copy of this",
    ),
    (
        "mit",
        "substantial portions",
        "permission notice shall be included in all copies or substantial portions",
    ),
    (
        "x11",
        "consortium advertising",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "fee hereby",
        "distribute this software for any purpose with or without fee is hereby granted provided",
    ),
    (
        "0bsd",
        "fee hereby",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "hpnd",
        "fee documentation",
        "this software and its documentation for any purpose and without fee is hereby",
    ),
    (
        "ntp",
        "fee documentation",
        "this software and its documentation for any purpose with or without fee is hereby",
    ),
    (
        "postgresql",
        "fee agreement",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    ("ncsa", "deal restriction", "to deal with the software without restriction"),
    (
        "bsd",
        "redistribution binary",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse promote",
        "be used to endorse or promote products derived from this software without",
    ),
    (
        "bsd-4-clause",
        "advertising mentioning",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause-clear",
        "patent express",
        r"no express or implied licenses to any party\S*(?: s)? patent rights",
    ),
    ("apache-2.0", "apache january", "apache license version 2 0 january 2004"),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor license",
    ),
    (
        "apache-1.1",
        "acknowledgment",
        r"acknowledgment \S*this product includes software developed by the apache",
    ),
    ("gpl-1.0", "foundation general", f"{GPL} {FSF} {V1}"),
    ("gpl-2.0", "foundation general", f"{GPL} {FSF} {V2}"),
    ("gpl-3.0", "foundation general", f"{GPL} {FSF} {V3}"),
    ("lgpl-2.0", "foundation general", f"{LGPL} {FSF} {V2}"),
    ("lgpl-2.1", "foundation general", f"{LGPL} {FSF} {VERSION}2 1"),
    ("lgpl-3.0", "foundation general", f"{LGPL} {FSF} {V3}"),
    ("agpl-3.0", "foundation affero", f"{AGPL} {FSF} {V3}"),
    (
        "gpl-3.0",
        "copyleft kinds",
        "gnu general public license is a free copyleft license for software and other kinds",
    ),
    (
        "agpl-3.0",
        "cooperation server",
        "ensure cooperation with the community in the case of network server software",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "gfdl",
        "permission document",
        "permission is granted to copy distribute and or modify this document",
    ),
    (
        "mpl-2.0",
        "mozilla form",
        "this source code form is subject to the terms of the mozilla public license",
    ),
    ("mpl-2.0", "mpl copy", "if a copy of the mpl was not distributed with this file"),
    (
        "mpl-1.1",
        "mozilla contents",
        "contents of this file are subject to the mozilla public license version 1 1",
    ),
    (
        "epl",
        "eclipse accompanying",
        "the accompanying program is provided under the terms of this eclipse public",
    ),
    (
        "cpl",
        "common accompanying",
        "the accompanying program is provided under the terms of this common public",
    ),
    ("cddl", "cddl header", "cddl header (?:start|end|in each file)"),
    (
        "eupl",
        "commission approved",
        "as soon (?:as )?they will be approved by the european commission",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("libpng", "png supplied", "the png reference library is supplied"),
    (
        "bsl-1.0",
        "organization obtaining",
        "to any person or organization obtaining a copy of the software",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "cc0",
        "waived neighboring",
        "has waived all copyright and related or neighboring rights",
    ),
    (
        "cc0",
        "affirmer",
        "affirmer hereby overtly fully permanently irrevocably and unconditionally waives",
    ),
    (
        "public-domain",
        "identified restrictions",
        "identified as being free of known restrictions under copyright law",
    ),
    (
        "public-domain",
        "government domain",
        "work of the (?:united states|u s) government and is in the public domain",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "psf",
        "python agreement",
        "this license agreement is between the python software foundation",
    ),
    (
        "php",
        "php subject",
        r"this source file is subject to version \d \d+ of the php license",
    ),
    (
        "perl",
        "perl itself",
        "under the same terms as (?:the )?perl(?: 5)?(?: programming language system)? itself",
    ),
    ("ruby", "ruby terms", "under the same terms as ruby"),
    ("artistic", "semblance", "maintains some semblance of artistic control"),
    (
        "openssl",
        "openssl toolkit",
        "developed by the openssl project for use in the openssl toolkit",
    ),
    (
        "ijg",
        "jpeg independent",
        "based in part on the work of the independent jpeg group",
    ),
    (
        "ftl",
        "freetype",
        "this file is part of the freetype project and may only be used",
    ),
    (
        "unicode",
        "unicode obtaining",
        "to any person obtaining a copy of the unicode data files",
    ),
    (
        "upl",
        "larger subject",
        "subject to the condition set forth below(?: \\S+){1,70} larger works",
    ),
    (
        "blueoak",
        "everyone permission",
        "this license gives everyone as much permission to work with this software",
    ),
    (
        "sleepycat",
        "accompanied db",
        "accompanied by information on how to obtain complete source code for the db",
    ),
    (
        "ofl",
        "font sold",
        "neither the font software nor any of its individual components(?: \\S+){1,8} sold by itself",
    ),
    ("lppl", "lppl maintenance", "this work has the lppl maintenance status"),
    (
        "ogl",
        "sector information",
        "contains public sector information licensed under the open government licen[cs]e",
    ),
    (
        "cc-by",
        "unrestricted medium",
        "permits unrestricted use distribution and reproduction in any medium provided",
    ),
    (
        "cc-by-nc",
        "permits reproduction",
        f"permits (?:unrestricted |any )?{NC} use distribution and reproduction",
    ),
    (
        "busl-1.1",
        "anniversary",
        "effective on the change date or the fourth anniversary",
    ),
    (
        "elastic",
        "hosted managed",
        "may not provide the software to third parties as a hosted or managed service",
    ),
    (
        "commons-clause",
        "sell grant",
        "the license does not grant to you the right to sell the software",
    ),
    (
        "proprietary",
        "reproduced part",
        "no part of this (?:book|publication|document|work|site) may be reproduced",
    ),
    (
        "proprietary",
        "copying",
        "unauthori[sz]ed copying of this file(?: via any medium)? is strictly prohibited",
    ),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "proprietary",
        "confidential proprietary",
        "(?:is|contains)(?: the)? confidential and proprietary information",
    ),
    (
        "no-mining",
        "mining reserved",
        "rights(?: are)? reserved including (?:those|rights) for text and data mining",
    ),
    (
        "no-mining",
        "train used",
        "not be used to train (?:any )?(?:ai|artificial intelligence|machine learning)",
    ),
]

_URLS = [
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc-by-sa", "creativecommons sa", "creativecommons org licenses by sa"),
    ("cc-by-nd", "creativecommons nd", "creativecommons org licenses by nd"),
    ("cc-by-nc", "creativecommons nc", "creativecommons org licenses by nc"),
    ("cc-by-nc-sa", "creativecommons nc", "creativecommons org licenses by nc sa"),
    (
        "cc-by-nc-nd",
        "creativecommons nc",
        "creativecommons org licenses by (?:nc nd|nd nc)",
    ),
    ("cc0", "creativecommons zero", "creativecommons org publicdomain zero"),
    (
        "public-domain",
        "creativecommons",
        "creativecommons org (?:publicdomain mark|licenses publicdomain)",
    ),
    ("apache-2.0", "apache org", "apache org licenses license 2 0"),
    ("apache-1.1", "apache org", "apache org licenses license 1 1"),
    ("gpl", "gnu org", "gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2.0", "gnu org", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu org", "gnu org licenses gpl 3 0"),
    ("lgpl", "gnu org", "gnu org (?:licenses lgpl|copyleft lesser)"),
    ("lgpl-2.1", "gnu org", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu org", "gnu org licenses lgpl 3 0"),
    ("agpl-3.0", "gnu org", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "gnu org", "gnu org (?:licenses|copyleft) (?:old licenses )?fdl"),
    ("mit", "opensource mit", f"{OSI} mit"),
    ("mit", "mit org", "mit license org"),
    ("isc", "opensource isc", f"{OSI} isc"),
    ("bsd-2-clause", "opensource bsd", f"{OSI} bsd (?:2 clause|license)"),
    ("bsd-3-clause", "opensource bsd", f"{OSI} bsd 3 clause"),
    ("mpl-2.0", "mozilla org", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse org", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse org", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost org", "boost org license 1 0"),
    ("unlicense", "unlicense org", "unlicense org"),
    ("wtfpl", "wtfpl net", "wtfpl net"),
    ("ofl", "org", "scripts sil org ofl|openfontlicense org"),
    ("lppl", "latex org", "latex project org lppl"),
    ("php", "php net", "php net license"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("ogl", "nationalarchives", "nationalarchives gov uk doc open government licence"),
    ("dl-de", "govdata", "govdata de dl de (?:by|zero)"),
    ("polyform", "polyformproject", "polyformproject org licenses"),
]

_NAMES = [
    ("mit", "mit", f"mit(?: style)? {LICENSE}d?"),
    ("mit", "mit", f"{LICENSE} mit"),
    ("mit", "expat", f"expat {LICENSE}"),
    ("mit-0", "mit attribution", f"mit no attribution(?: {LICENSE})?"),
    ("x11", "x11", f"(?:mit )?x11 {LICENSE}"),
    ("isc", "isc", f"isc {LICENSE}"),
    ("bsd", "bsd", f"bsd(?: style| like)? {LICENSE}d?"),
    ("0bsd", "bsd zero", f"(?:bsd zero clause|zero clause bsd)(?: {LICENSE})?"),
    (
        "bsd-2-clause",
        "bsd clause",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {LICENSE})?",
    ),
    ("bsd-2-clause", "bsd simplified", f"simplified bsd {LICENSE}"),
    ("bsd-2-clause", "freebsd", f"freebsd {LICENSE}"),
    (
        "bsd-3-clause",
        "bsd clause",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {LICENSE}"),
    ("bsd-4-clause", "bsd", f"(?:bsd 4 clause|4 clause bsd|original bsd) {LICENSE}"),
    ("apache", "apache", f"apache(?: software)? {LICENSE}"),
    ("apache-1.1", "apache", f"apache(?: software)? {LICENSE} {VERSION}1 1"),
    ("apache-2.0", "apache", f"apache(?: software)? {LICENSE} {V2}"),
    ("apache-2.0", "apache", f"apache {V2} {LICENSE}d?"),
    ("gpl", "gnu general", f"gnu general public {LICENSE}"),
    ("gpl", "licence general", "general public licence"),
    ("gpl", "gnu", f"gnu (?:gpl|public {LICENSE})"),
    ("gpl", "publique gnu", "licence publique générale gnu"),
    ("gpl", "licencia gnu", "licencia pública general(?: de)? gnu"),
    ("gpl-1.0", "general public", f"{GPL} {V1}"),
    ("gpl-2.0", "general public", f"{GPL} {V2}"),
    ("gpl-3.0", "general public", f"{GPL} {V3}"),
    ("gpl-2.0", "general version", f"version 2 of the {GPL}"),
    ("gpl-3.0", "general version", f"version 3 of the {GPL}"),
    ("gpl-2.0", "gpl", f"(?:gnu )?gpl {V2}"),
    ("gpl-3.0", "gpl", f"(?:gnu )?gpl {V3}"),
    ("gpl-2.0", "gplv2", "(?:gnu )?gplv2"),
    ("gpl-3.0", "gplv3", "(?:gnu )?gplv3"),
    ("lgpl", "general public", LGPL),
    ("lgpl", "gnu lgpl", "gnu lgpl"),
    ("lgpl-2.0", "general public", f"{LGPL} {V2}"),
    ("lgpl-2.1", "general public", f"{LGPL} {VERSION}2 1"),
    ("lgpl-3.0", "general public", f"{LGPL} {V3}"),
    ("lgpl-2.1", "lgpl", f"(?:gnu )?lgpl {VERSION}2 1"),
    ("lgpl-3.0", "lgpl", f"(?:gnu )?lgpl {V3}"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    ("agpl", "affero", f"{AGPL}|(?:gnu )?affero gpl"),
    ("agpl-3.0", "affero", f"(?:{AGPL}|(?:gnu )?affero gpl) {V3}"),
    ("agpl-3.0", "agpl", f"(?:gnu )?agpl {V3}"),
    ("agpl-3.0", "agplv3", "agplv3"),
    ("gfdl", "documentation free", f"(?:gnu )?free documentation {LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {LICENSE}"),
    ("mpl-1.1", "mozilla", f"mozilla public {LICENSE} {VERSION}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {LICENSE} {V2}"),
    ("mpl-2.0", "mpl", f"mpl {VERSION}2 0"),
    ("epl", "eclipse", f"eclipse public {LICENSE}"),
    ("epl-1.0", "eclipse", f"eclipse public {LICENSE} {V1}"),
    ("epl-2.0", "eclipse", f"eclipse public {LICENSE} {V2}"),
    ("bsd-3-clause", "eclipse distribution", f"eclipse distribution {LICENSE}"),
    ("cpl", "common public", f"common public {LICENSE}"),
    (
        "cddl",
        "development distribution",
        f"common development and distribution {LICENSE}",
    ),
    ("eupl", "european public", f"european union public {LICENSE}"),
    ("eupl", "eupl", f"eupl {VERSION}1 [012]"),
    ("cecill", "cecill", f"cecill (?:{LICENSE}|{VERSION}2)|licence cecill"),
    ("cecill-b", "cecill", "(?:licence )?cecill b"),
    ("cecill-c", "cecill", "(?:licence )?cecill c"),
    ("osl", "open software", f"open software {LICENSE}"),
    ("afl", "academic", f"academic free {LICENSE}"),
    ("ecl", "educational", f"educational community {LICENSE}"),
    ("artistic", "artistic", f"(?:perl|clarified) artistic {LICENSE}"),
    ("artistic-2.0", "artistic", f"artistic {LICENSE} {VERSION}2 0"),
    ("bsl-1.0", "boost", f"boost software {LICENSE}"),
    ("zlib", "zlib", f"zlib(?: libpng)? {LICENSE}"),
    ("psf", "python", f"python software foundation {LICENSE}"),
    ("php", "php", f"php {LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("openssl", "openssl", f"openssl {LICENSE}"),
    ("curl", "curl", f"curl {LICENSE}"),
    ("ncsa", "ncsa", f"(?:university of illinois )?ncsa open source {LICENSE}"),
    ("upl", "universal permissive", f"universal permissive {LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: notice and| and document)? {LICENSE}",
    ),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE}"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {LICENSE}"),
    ("apsl", "apple", f"apple public source {LICENSE}"),
    ("qpl", "q public", f"q public {LICENSE}"),
    ("zpl", "zope", f"zope public {LICENSE}"),
    ("mulanpsl", "mulan", f"mulan (?:psl|permissive software {LICENSE})"),
    ("blueoak", "oak", f"blue oak model {LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {LICENSE}"),
    ("lppl", "latex", f"latex project public {LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("beerware", "beer ware", f"beer ware {LICENSE}"),
    (
        "cc0",
        "cc0",
        "cc0 (?:1 0(?: universal)?|licen[cs]e)(?: public domain dedication)?",
    ),
    ("cc0", "commons", f"{CC} (?:zero|cc0)"),
    ("cc-by", "cc by", "cc by [1-4] [05]"),
    ("cc-by-sa", "cc sa", "cc by sa"),
    ("cc-by-nd", "cc nd", "cc by nd"),
    ("cc-by-nc", "cc nc", "cc by nc"),
    ("cc-by-nc-sa", "cc nc", "cc by nc sa"),
    ("cc-by-nc-nd", "cc nc", "cc by nc nd"),
    ("cc-by", "commons", f"{CC} (?:attribution|by)"),
    ("cc-by-sa", "attribution", f"(?:{CC} )?attribution {SA}"),
    ("cc-by-nd", "attribution", f"(?:{CC} )?attribution {ND}"),
    ("cc-by-nc", "attribution", f"(?:{CC} )?attribution {NC}"),
    ("cc-by-nc-sa", "attribution", f"(?:{CC} )?attribution {NC} {SA}"),
    ("cc-by-nc-nd", "attribution", f"(?:{CC} )?attribution {NC} {ND}"),
    ("cc-by-sa", "commons sa", f"{CC} by sa"),
    ("cc-by-nd", "commons nd", f"{CC} by nd"),
    ("cc-by-nc", "commons nc", f"{CC} by nc"),
    ("cc-by", "namensnennung", f"{CC} namensnennung"),
    (
        "cc-by-sa",
        "namensnennung",
        f"(?:{CC} )?namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nd", "namensnennung", f"(?:{CC} )?namensnennung keine bearbeitung(?:en)?"),
    (
        "cc-by-nc",
        "namensnennung",
        f"(?:{CC} )?namensnennung (?:nicht ?kommerziell|keine kommerzielle nutzung)",
    ),
    ("cc-by-sa", "partage", f"(?:{CC} )?attribution partage dans les mêmes conditions"),
    ("cc-by-nd", "pas modification", f"(?:{CC} )?attribution pas de modification"),
    (
        "cc-by-nc",
        "commerciale",
        f"(?:{CC} )?attribution pas d(?: |’)utilisation commerciale",
    ),
    ("cc-by", "commons", f"{CC} (?:atribución|reconocimiento)"),
    ("cc-by-sa", "commons", f"{CC} (?:atribución|reconocimiento) compartir ?igual"),
    (
        "cc-by-nd",
        "commons",
        f"{CC} (?:atribución|reconocimiento) sin ?(?:obra ?)?derivadas?",
    ),
    ("cc-by-nc", "commons", f"{CC} (?:atribución|reconocimiento) no ?comercial"),
    ("lal", "art", f"free art {LICENSE}|licence art libre"),
    ("odbl", "database", f"open database {LICENSE}"),
    ("odc-by", "commons data", f"open data commons attribution {LICENSE}"),
    ("pddl", "dedication", f"public domain dedication and {LICENSE}"),
    (
        "cdla-permissive",
        "community permissive",
        "community data license agreement permissive",
    ),
    ("cdla-sharing", "community sharing", "community data license agreement sharing"),
    ("ogl", "government", f"open government {LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    (
        "public-domain",
        "domain public",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    ("busl-1.1", "business source", f"business source {LICENSE}"),
    ("sspl", "server side", f"server side public {LICENSE}"),
    ("elastic", "elastic", f"elastic {LICENSE}"),
    (
        "polyform",
        "polyform",
        "polyform (?:noncommercial|shield|strict|perimeter|small business|free trial)",
    ),
    ("commons-clause", "commons clause", "commons clause"),
    ("openrail", "rail", "(?:creativeml|bigscience) (?:open )?rail"),
    ("eula", "agreement user", f"end user {LICENSE} agreement"),
    (
        "non-commercial",
        "only",
        f"for (?:personal (?:and )?)?{NC} (?:use|purposes) only",
    ),
    ("reserved", "reserved rights", "all rights are reserved"),
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "droits", "tous droits r(?:é|É|e)serv(?:é|É|e)s"),
    (
        "reserved",
        "derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("reserved", "direitos", "todos os direitos reservados"),
    ("reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
]

# Boilerplate phrases for the three most common license statements, matched regardless of context.
_PHRASES = [
    ("cc-by", "cc by", "cc by"),
    ("gpl", "general public license", "general public license"),
    ("reserved", "reserved rights", "all rights reserved"),
]

_HINTS = [
    ("gpl", "gpl", "gpl"),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "gfdl", "gfdl"),
    ("cddl", "cddl", "cddl"),
    ("odbl", "odbl", "odbl"),
    ("cc0", "cc0", "cc0"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("openrail", "openrail", "openrail"),
    ("eula", "eula", "eula"),
    ("creative-commons", "commons creative", "creative commons"),
    ("creative-commons", "reserved some", "some rights reserved"),
    ("public-domain", "domain public", "public domain"),
    ("public-domain", "gemeinfrei", "gemeinfrei"),
    ("copyright", "copyright", r"copyright(?: c| ©)? (?:©)?(?:19|20)\d\d"),
    ("copyright", "©", r"© (?:19|20)\d\d"),
]

_SIGNATURES = {
    VETO: _VETOES,
    TAG: _TAGS,
    TEXT: _TEXTS,
    URL: _URLS,
    NAME: _NAMES,
    PHRASE: _PHRASES,
    HINT: _HINTS,
}
RULES = tuple(
    Rule(label, kind, tuple(keywords.split()), pattern)
    for kind, signatures in _SIGNATURES.items()
    for label, keywords, pattern in signatures
)


def terms_of(label: str | None) -> str | None:
    """Return the ``TERMS`` category of a label, or ``None`` if it has none (e.g. a bare copyright notice)."""
    return next(
        (
            category
            for category, pattern in _TERMS_PATTERNS.items()
            if label and pattern.match(label)
        ),
        None,
    )
