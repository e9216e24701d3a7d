"""License detection rules, in order of precedence.

Each pattern is a regex over normalised text: lower-case alphanumeric words joined by single spaces,
so "Apache-2.0" becomes ``apache 2 0``. Patterns match whole words only, and are evaluated only on
texts that contain one of the rule's keywords. Labels follow SPDX identifiers where available.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum


class Priority(IntEnum):
    """Confidence of each match type, as a percentage."""

    TAG = 100
    LEGAL_TEXT = 95
    VERSION = 90
    NAME = 75
    NOTICE = 60
    PHRASE = 50
    HINT = 25


@dataclass(frozen=True)
class Rule:
    label: str
    keywords: str
    pattern: str
    priority: int


# (label, keywords, pattern): generic phrases, reported even inside a higher-priority detection.
PHRASES = (
    ("cc-by", "cc", "cc by"),
    ("gpl", "general", "general public license"),
    ("reserved", "reserved", "all rights reserved"),
)

_LICENSE = "licen[sc]e"
_CC = "(?:cc by|creative commons attribution|creativecommons org licenses by)"
_CC_WORDS = "cc commons creativecommons"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv(?:ative)?s)"

# (label, keywords, pattern, versions): license names and aliases.
NAMES = (
    ("cc-by-nc-sa", _CC_WORDS, f"{_CC} {_NC} {_SA}", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc-nd", _CC_WORDS, f"{_CC} {_NC} {_ND}", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc", _CC_WORDS, f"{_CC} {_NC}", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-sa", _CC_WORDS, f"{_CC} {_SA}", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nd", _CC_WORDS, f"{_CC} {_ND}", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by", _CC_WORDS, _CC, "1.0 2.0 2.5 3.0 4.0"),
    (
        "cc0",
        "cc0 zero",
        "cc0|(?:cc|creative commons|creativecommons org publicdomain) zero",
        "1.0",
    ),
    (
        "agpl",
        "affero agpl",
        f"(?:gnu )?(?:affero (?:general public {_LICENSE}|gpl)|agpl)",
        "3.0",
    ),
    (
        "lgpl",
        "lesser library lgpl",
        f"(?:gnu )?(?:(?:lesser|library) (?:general public {_LICENSE}|gpl)|lgpl)",
        "2.0 2.1 3.0",
    ),
    (
        "gpl",
        "general gpl",
        f"(?:gnu )?(?:general public {_LICENSE}|gpl)",
        "1.0 2.0 3.0",
    ),
    (
        "gfdl",
        "documentation gfdl",
        f"(?:gnu )?free documentation {_LICENSE}|gfdl",
        "1.1 1.2 1.3",
    ),
    (
        "apache",
        "apache",
        f"apache (?:software |org licenses )?{_LICENSE}",
        "1.0 1.1 2.0",
    ),
    ("mit-0", "mit", "mit no attribution", ""),
    (
        "mit",
        "mit expat",
        f"(?:mit|expat) {_LICENSE}d?|(?:licen[sc]ed under|licenses) mit",
        "",
    ),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd 4 clause|(?:4|four) clause bsd|original bsd {_LICENSE}",
        "",
    ),
    (
        "bsd-3-clause",
        "bsd",
        f"bsd 3 clause|(?:(?:3|three) clause|new|revised|modified) bsd(?: {_LICENSE})?",
        "",
    ),
    (
        "bsd-2-clause",
        "bsd freebsd",
        f"bsd 2 clause|(?:(?:2|two) clause|simplified) bsd(?: {_LICENSE})?|freebsd {_LICENSE}",
        "",
    ),
    ("0bsd", "bsd 0bsd", "0bsd|zero clause bsd|bsd zero clause", ""),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?", ""),
    ("isc", "isc", f"isc {_LICENSE}d?", ""),
    ("mpl", "mozilla", f"mozilla (?:public {_LICENSE}|org mpl)", "1.0 1.1 2.0"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}", "1.0 2.0"),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE}", "1.0"),
    ("cpl", "common", f"common public {_LICENSE}", "1.0"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}", "1.0"),
    (
        "cddl",
        "cddl common",
        f"cddl|common development and distribution {_LICENSE}",
        "1.0 1.1",
    ),
    ("eupl", "eupl european", f"eupl|european union public {_LICENSE}", "1.0 1.1 1.2"),
    (
        "artistic",
        "artistic",
        f"(?:perl|clarified|under the) artistic {_LICENSE}",
        "1.0 2.0",
    ),
    ("afl", "academic", f"academic free {_LICENSE}", "1.1 1.2 2.0 2.1 3.0"),
    ("osl", "software", f"open software {_LICENSE}", "1.0 2.0 2.1 3.0"),
    ("bsl", "boost", f"boost software {_LICENSE}", "1.0"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}", ""),
    ("unlicense", "unlicense", "the unlicense|unlicense org", ""),
    ("wtfpl", "wtfpl", "wtfpl", ""),
    ("beerware", "beerware ware", f"beer ?ware {_LICENSE}", ""),
    ("psf", "python psf", f"(?:python software foundation|psf) {_LICENSE}", "2.0"),
    ("php", "php", f"php {_LICENSE}", "3.0 3.01"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}", ""),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}", ""),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {_LICENSE}", ""),
    ("oldap", "openldap", f"openldap public {_LICENSE}", "2.8"),
    ("vim", "vim", f"vim {_LICENSE}", ""),
    ("x11", "x11", f"x11 {_LICENSE}", ""),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{_LICENSE}", ""),
    (
        "w3c",
        "w3c",
        f"w3c (?:software (?:notice and |and document )?|document ){_LICENSE}",
        "",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}(?: agreement)?", "3.0"),
    ("zpl", "zope", f"zope public {_LICENSE}", "1.1 2.0 2.1"),
    ("lppl", "latex lppl", f"latex project public {_LICENSE}|lppl", "1.2 1.3 1.3c"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}", "1.0 1.1"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}", ""),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}", ""),
    ("apsl", "apple", f"apple public source {_LICENSE}", "1.0 1.1 1.2 2.0"),
    ("ipl", "ibm", f"ibm public {_LICENSE}", "1.0"),
    ("npl", "netscape", f"netscape public {_LICENSE}", "1.0 1.1"),
    ("spl", "sun", f"sun public {_LICENSE}", "1.0"),
    ("qpl", "q", f"q public {_LICENSE}", "1.0"),
    ("upl", "permissive", f"universal permissive {_LICENSE}", "1.0"),
    ("ecl", "educational", f"educational community {_LICENSE}", "1.0 2.0"),
    ("nasa", "nasa", "nasa open source agreement", "1.3"),
    ("blueoak", "oak", f"blue oak model {_LICENSE}", "1.0.0"),
    ("mulanpsl", "mulan", f"mulan (?:psl|permissive software {_LICENSE})", "1.0 2.0"),
    ("cecill-b", "cecill", "cecill b", ""),
    ("cecill-c", "cecill", "cecill c", ""),
    ("cecill", "cecill", "cecill", "1.1 2.0 2.1"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}", ""),
    ("sspl", "server sspl", f"server side public {_LICENSE}|sspl", "1.0"),
    ("busl", "business", f"business source {_LICENSE}", "1.1"),
    ("elastic", "elastic", f"elastic {_LICENSE}", "2.0"),
    ("commons-clause", "commons", f"commons clause(?: {_LICENSE} condition)?", ""),
    (
        "polyform-noncommercial",
        "polyform",
        f"polyform non ?commercial(?: {_LICENSE})?",
        "1.0.0",
    ),
    (
        "polyform-small-business",
        "polyform",
        f"polyform small business(?: {_LICENSE})?",
        "1.0.0",
    ),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}", "2.1 3.0"),
    ("openrail", "openrail rail", "openrail(?: m)?|open rail m", ""),
    ("odbl", "odbl database", f"odbl|open database {_LICENSE}", "1.0"),
    (
        "odc-by",
        "odc commons",
        f"odc by|open data commons attribution {_LICENSE}",
        "1.0",
    ),
    ("pddl", "dedication", f"public domain dedication (?:and )?{_LICENSE}", "1.0"),
    (
        "cdla-permissive",
        "permissive",
        "(?:cdla|data license agreement) permissive",
        "1.0 2.0",
    ),
    ("cdla-sharing", "sharing", "(?:cdla|data license agreement) sharing", "1.0"),
    ("ogl", "government", f"open government {_LICENSE}", "1.0 2.0 3.0"),
    ("etalab", "ouverte", "licence ouverte(?: open licence)?", "1.0 2.0"),
    ("dl-de-by", "datenlizenz", "datenlizenz deutschland namensnennung", "2.0"),
    ("lal", "art", f"free art {_LICENSE}|licence art libre", "1.2 1.3"),
    ("opubl", "publication", f"open publication {_LICENSE}", "1.0"),
    (
        "nlod",
        "nlod norwegian",
        f"nlod|norwegian {_LICENSE} for open government data",
        "1.0 2.0",
    ),
    ("iodl", "italian", f"italian open data {_LICENSE}", "1.0 2.0"),
    ("dl-de-zero", "datenlizenz", "datenlizenz deutschland zero", "2.0"),
    ("c-uda", "computational", "computational use of data agreement", "1.0"),
    ("o-uda", "agreement", "open use of data agreement", "1.0"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {_LICENSE})", "1.1 1.2"),
    ("shl", "solderpad", f"solderpad hardware {_LICENSE}", "0.51 2.0 2.1"),
    ("tapr-ohl", "tapr", f"tapr open hardware {_LICENSE}", "1.0"),
    ("bitstream-vera", "bitstream", f"bitstream vera (?:fonts? )?{_LICENSE}", ""),
    ("ipa", "ipa", f"ipa font {_LICENSE}", ""),
    ("ubuntu-font", "ubuntu", f"ubuntu font {_LICENSE}", "1.0"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}", ""),
    ("ijg", "jpeg", f"independent jpeg group (?:s )?{_LICENSE}", ""),
    ("imagemagick", "imagemagick", f"imagemagick {_LICENSE}", ""),
    ("curl", "curl", f"the curl {_LICENSE}", ""),
    ("icu", "icu", f"icu {_LICENSE}", ""),
    ("tcl", "tcl", f"tcl (?:tk )?{_LICENSE}", ""),
    ("sendmail", "sendmail", f"sendmail {_LICENSE}", ""),
    (
        "wxwindows",
        "wxwindows wxwidgets",
        f"wx(?:windows|widgets) (?:library )?{_LICENSE}",
        "",
    ),
    ("erlpl", "erlang", f"erlang public {_LICENSE}", "1.1"),
    ("efl", "eiffel", f"eiffel forum {_LICENSE}", "1.0 2.0"),
    ("lpl", "lucent", f"lucent public {_LICENSE}", "1.0 1.02"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}", "1.1 1.5"),
    ("rpsl", "realnetworks", f"realnetworks public source {_LICENSE}", "1.0"),
    ("sissl", "industry", f"sun industry standards source {_LICENSE}", "1.2"),
    ("sgi-b", "sgi", f"sgi free software {_LICENSE} b", "1.0 1.1 2.0"),
    ("watcom", "watcom", f"open watcom public {_LICENSE}", "1.0"),
    ("aladdin", "aladdin", f"aladdin free public {_LICENSE}", ""),
    ("cal", "autonomy", f"cryptographic autonomy {_LICENSE}", "1.0"),
    ("parity", "parity", f"parity public {_LICENSE}", "6.0.0 7.0.0"),
    ("prosperity", "prosperity", f"prosperity public {_LICENSE}", "3.0.0"),
    ("polyform-shield", "polyform", f"polyform shield(?: {_LICENSE})?", "1.0.0"),
    ("fsl", "functional", f"functional source {_LICENSE}", "1.1"),
    ("rsal", "redis", f"redis source available {_LICENSE}", "2.0"),
    ("confluent-community", "confluent", f"confluent community {_LICENSE}", "1.0"),
    ("open-game", "game", f"open game {_LICENSE}", "1.0a"),
)

# (label, keywords, pattern): excerpts from license texts and their standard headers.
LEGAL_TEXTS = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "be included in all copies or substantial portions of the software",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd-3-clause",
        "endorse",
        "may (?:not )?be used to endorse or promote products derived from",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "isc",
        "hereby",
        "distribute this software for any purpose with or without fee is hereby",
    ),
    (
        "hpnd",
        "hereby",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "apache-2.0",
        "compliance",
        "may not use this file except in compliance with the license",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "gpl-3.0",
        "copyleft",
        "the gnu general public license is a free copyleft license for",
    ),
    (
        "gpl-2.0",
        "guarantee",
        "guarantee your freedom to share and change free software",
    ),
    (
        "agpl-3.0",
        "cooperation",
        "cooperation with the community in the case of network server",
    ),
    (
        "lgpl-2.1",
        "designated",
        "applies to some specially designated software packages",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "epl",
        "accompanying",
        "the accompanying program is provided under the terms of this eclipse",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1.0",
        "hereby",
        "hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("artistic", "perl", "under the same terms as (?:the )?perl(?: 5)?(?: itself)?"),
    ("ofl", "font", "with reserved font names?"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright",
    ),
    (
        "fsful",
        "unlimited",
        "gives unlimited permission to copy distribute and modify it",
    ),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "bsd",
        "redistributions",
        "redistributions of source code must retain the above copyright",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights",
    ),
    ("ncsa", "deal", "to deal with the software without restriction"),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "apache-1.1",
        "apache",
        "includes software developed by the apache software foundation",
    ),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    ("php", "php", "this product includes php software freely available from"),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    (
        "lgpl-3.0",
        "supplemented",
        "supplemented by the additional permissions listed below",
    ),
    (
        "gfdl",
        "textbook",
        "make a manual textbook or other functional and useful document free",
    ),
    (
        "mpl-2.0",
        "secondary",
        "this source code form is incompatible with secondary licenses",
    ),
    ("cddl", "cddl", "include this cddl header in each file"),
    ("lppl", "maintenance", "this work has the lppl maintenance status"),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    ("psf", "psf", "psf hereby grants licensee a nonexclusive royalty free"),
    (
        "unicode",
        "unicode",
        "obtaining a copy of the unicode data files and any associated",
    ),
    ("cecill", "abiding", "under french law and abiding by the rules of distribution"),
    ("busl", "change", "effective on the change date or the fourth anniversary"),
    (
        "elastic-2.0",
        "hosted",
        "not provide the software to third parties as a hosted or managed",
    ),
    (
        "commons-clause",
        "sell",
        "the license does not grant to you the right to sell the software",
    ),
    ("ogl", "sector", "contains public sector information licensed under the"),
    ("cc0", "affirmer", "affirmer hereby overtly fully permanently irrevocably and"),
    (
        "classpath-exception",
        "link",
        "give you permission to link this library with independent",
    ),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
)

# (label, keywords, pattern): rights notices that do not name a license.
NOTICES = (
    ("reserved", "vorbehalten", "alle rechte (?:sind )?vorbehalten"),
    ("reserved", "droits", "tous droits r(?:é|e)serv(?:é|e)s"),
    (
        "reserved",
        "reservados",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("reserved", "direitos", "todos os direitos reservados"),
    ("reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("reserved", "prawa", "wszelkie prawa zastrze(?:ż|z)one"),
    ("reserved", "защищены", "(?:В|в)се права защищены"),
    ("reserved", "förbehållna", "alla rättigheter förbehållna"),
    ("reserved", "rettigheder", "alle rettigheder forbeholdes"),
    ("reserved", "rettigheter", "alle rettigheter (?:forbeholdt|reservert)"),
    ("reserved", "oikeudet", "kaikki oikeudet pidätetään"),
    ("reserved", "vyhrazena", "všechna práva vyhrazena"),
    ("reserved", "fenntartva", "minden jog fenntartva"),
    ("reserved", "drepturile", "toate drepturile rezervate"),
    ("reserved", "hakları", "tüm hakları saklıdır"),
    ("reserved", "dilindungi", "hak cipta dilindungi"),
    (
        "proprietary",
        "nachdruck",
        "nachdruck (?:auch auszugsweise )?(?:verboten|nur mit)",
    ),
    ("proprietary", "interdite", "reproduction (?:même partielle )?(?:est )?interdite"),
    ("proprietary", "prohibida", "prohibida (?:su|la) reproducción"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "prohibited",
        r"unauthori[sz]ed (?:copying|use)(?: \S+){0,9} prohibited",
    ),
    ("proprietary", "reproduced", r"no part of this \S+ may be reproduced"),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    ("proprietary", "eula agreement", f"end user {_LICENSE} agreement|this eula"),
    (
        "non-commercial",
        "commercial noncommercial",
        "for non ?commercial (?:use|purposes) only",
    ),
    ("non-commercial", "commercial", "not for commercial use"),
    (
        "research-only",
        "research academic",
        "for (?:research|academic) (?:use|purposes) only",
    ),
    ("no-redistribution", "redistribute", "(?:do|may) not redistribute"),
    ("no-redistribution", "redistribution", "not for redistribution"),
    (
        "no-training",
        "train",
        "not be used to train (?:ai|artificial intelligence|machine)",
    ),
    (
        "no-training",
        "mining",
        "text and data mining (?:is prohibited|rights (?:are )?reserved)",
    ),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    ("public-domain", "domain", "this (?:work|file|code|text) is in the public domain"),
    ("public-domain", "mark", "public ?domain mark"),
)

# (label, keywords, pattern): weak indicators of license terms that no other rule covers.
HINTS = (
    ("copyright", "copyright ©", r"(?:copyright(?: c| ©)?|©) (?:19|20)\d\d"),
    ("unknown", "spdx", "spdx license identifier"),
    ("unknown", "reserved", "some rights reserved"),
    ("unknown", "license licence copying", f"see the (?:{_LICENSE}|copying) file"),
)


def _rules_for_name(
    label: str, keywords: str, name: str, versions: str
) -> Iterator[Rule]:
    """Yield versioned and unversioned rules for a license's name and SPDX tag."""
    spdx_id = label.replace("-", " ")
    tag = f"spdx license identifier {spdx_id}"
    for version in versions.split():
        digits = version.replace(".", " ")
        major = digits.removesuffix(" 0")
        # Treat "Version 2" as 2.0, unless a minor version follows.
        ver_re = digits if major == digits else rf"(?:{digits}|{major}(?! \d ))"
        pattern = f"(?:{name}) (?:{_LICENSE} )?(?:version |v ?)?{ver_re}|{spdx_id} (?:v ?)?{digits}"
        versioned = f"{label}-{version}"
        yield Rule(versioned, "spdx", f"{tag} {digits}", Priority.TAG)
        yield Rule(
            versioned, f"{keywords} {spdx_id.split()[0]}", pattern, Priority.VERSION
        )
        if label.endswith("gpl"):
            header = f"(?:{name}) as published by the free software foundation (?:either )?version"
            yield Rule(versioned, "foundation", f"{header} {ver_re}", Priority.VERSION)
            yield Rule(
                versioned,
                f"{label}v{version[0]}",
                f"{label}v{ver_re}",
                Priority.VERSION,
            )
    yield Rule(label, "spdx", tag, Priority.TAG)
    yield Rule(label, keywords, name, Priority.NAME)


RULES = (
    *(Rule(*signature, Priority.LEGAL_TEXT) for signature in LEGAL_TEXTS),
    *(rule for signature in NAMES for rule in _rules_for_name(*signature)),
    *(Rule(*signature, Priority.NOTICE) for signature in NOTICES),
    *(Rule(*signature, Priority.PHRASE) for signature in PHRASES),
    *(Rule(*signature, Priority.HINT) for signature in HINTS),
)
