"""License detection rules for names, URLs, notices and distinctive passages.

Patterns match whole words in normalised text, which is lowercased with each run of punctuation and
whitespace collapsed to one space: "Apache-2.0" becomes ``apache 2 0``. Angle brackets mark the
rule's keyword, which must be outside all regex groups; a rule runs only on texts that contain it.
"""

import re
from typing import NamedTuple

_LICENSE = "licen[cs]e"
_VERSION = "(?:version |v ?)?"
_LATER = r"or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
_BY_FSF = "as published by the free software foundation"
_GAP = r"(?:\S+ ){0,12}?"
_NONCOMMERCIAL = "non ?commercial"
_NODERIVATIVES = "no ?deriv(?:s|atives|ative works)"

# Statements that a license does not apply. They suppress the name they contain and have no label.
_NEGATIONS = (
    (None, rf"(?:not|never) <licensed under> (?:the |an? )?(?:\S+ ){{1,4}}?{_LICENSE}"),
    (None, rf"(?:not|never) <released under> (?:the |an? )?(?:\S+ ){{1,4}}?{_LICENSE}"),
    (None, rf"<not covered by> (?:the |an? )?(?:\S+ ){{1,4}}?{_LICENSE}"),
    (None, rf"<incompatible with> (?:the |an? )?(?:\S+ ){{1,4}}?{_LICENSE}"),
    (None, "<not in the public domain>"),
)

# Machine-readable tags.
_SPDX_TAGS = (
    ("mit", "<spdx license identifier mit>(?! 0 )"),
    ("mit-0", "<spdx license identifier mit 0>"),
    ("apache-2.0", "<spdx license identifier apache> 2(?: 0)?"),
    ("gpl-2.0", "<spdx license identifier gpl> 2(?: 0)?(?: only)?"),
    ("gpl-2.0-or-later", "<spdx license identifier gpl> 2 0 or later"),
    ("gpl-3.0", "<spdx license identifier gpl> 3(?: 0)?(?: only)?"),
    ("gpl-3.0-or-later", "<spdx license identifier gpl> 3 0 or later"),
    ("lgpl-2.1", "<spdx license identifier lgpl> 2 1(?: only| or later)?"),
    ("lgpl-3.0", "<spdx license identifier lgpl> 3 0(?: only| or later)?"),
    ("agpl-3.0", "<spdx license identifier agpl> 3 0(?: only| or later)?"),
    ("bsd-2-clause", "<spdx license identifier bsd> 2 clause"),
    ("bsd-3-clause", "<spdx license identifier bsd> 3 clause"),
    ("0bsd", "<spdx license identifier 0bsd>"),
    ("mpl-2.0", "<spdx license identifier mpl> 2(?: 0)?"),
    ("epl-2.0", "<spdx license identifier epl> 2(?: 0)?"),
    ("isc", "<spdx license identifier isc>"),
    ("zlib", "<spdx license identifier zlib>"),
    ("bsl-1.0", "<spdx license identifier bsl> 1 0"),
    ("cc0-1.0", "<spdx license identifier cc0>(?: 1 0)?"),
    ("unlicense", "<spdx license identifier unlicense>"),
)

# Passages from license texts and their standard notices.
_PASSAGES = (
    (
        "mit",
        "permission is <hereby granted free of charge> to any person obtaining a copy of",
    ),
    (
        "mit",
        "shall be included in all copies or <substantial portions> of the software",
    ),
    ("x11", "the name of the <x consortium> shall not be used in advertising"),
    ("ncsa", "to <deal with the software> without restriction"),
    (
        "isc",
        "distribute this software for any purpose <with or without fee> is hereby granted",
    ),
    (
        "apache-2.0",
        "<licensed to the apache software foundation>(?: asf)? under one or more",
    ),
    (
        "apache-2.0",
        "unless required by applicable law or <agreed to in writing> software",
    ),
    ("apache-2.0", "terms and conditions for <use reproduction and distribution>"),
    ("apache-1.1", "includes software <developed by the apache> software foundation"),
    (
        "bsd",
        "redistribution and use in <source and binary forms> with or without modification",
    ),
    (
        "bsd-3-clause",
        f"<neither the name> of {_GAP}nor the names of (?:its |any )?contributors",
    ),
    (
        "bsd-4-clause",
        "all <advertising materials mentioning> features or use of this software",
    ),
    (
        "bsd-3-clause-clear",
        "no express or implied licenses to any party s <patent rights> are",
    ),
    (
        "gpl-2.0-or-later",
        f"<general public> {_LICENSE} {_BY_FSF} either version 2 {_GAP}{_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        f"<general public> {_LICENSE} {_BY_FSF} either version 3 {_GAP}{_LATER}",
    ),
    (
        "lgpl-2.1",
        f"<lesser general public> {_LICENSE} {_BY_FSF} either version 2 {_GAP}{_LATER}",
    ),
    (
        "lgpl-3.0",
        f"<lesser general public> {_LICENSE} {_BY_FSF} either version 3 {_GAP}{_LATER}",
    ),
    (
        "lgpl-2.0",
        f"<library general public> {_LICENSE} {_BY_FSF} either version 2 {_GAP}{_LATER}",
    ),
    (
        "agpl-3.0",
        f"<affero general public> {_LICENSE} {_BY_FSF} either version 3 {_GAP}{_LATER}",
    ),
    ("gpl-2.0", "licenses for most software are designed to <take away your freedom>"),
    (
        "gpl-3.0",
        "is a <free copyleft license> for software and other kinds of works(?! specif)",
    ),
    (
        "agpl-3.0",
        "cooperation with the community in the case of <network server software>",
    ),
    (
        "classpath-exception",
        "permission to link this library with <independent modules>",
    ),
    ("gfdl", "with no <invariant sections> (?:with )?no front cover texts"),
    ("mpl-2.0", "if a <copy of the mpl> was not distributed with this file"),
    (
        "epl",
        "<accompanying program> is provided under the terms of this eclipse public license",
    ),
    ("cddl", "include this <cddl header> in each file"),
    ("zlib", "the origin of this software must not be <misrepresented>"),
    ("bsl-1.0", "to any <person or organization obtaining> a copy of the software"),
    ("unlicense", "free and <unencumbered software> released into the public domain"),
    (
        "cc0-1.0",
        "(?:has|have) <waived all copyright> and related or neighbou?ring rights",
    ),
    ("ofl", "obtaining a copy of the <font software> to use study copy"),
    ("openssl", "includes software developed by the <openssl project>"),
    ("postgresql", "without fee and <without a written agreement> is hereby granted"),
    ("json", "the software shall be used for <good not evil>"),
    ("beerware", "you can <buy me a beer> in return"),
    ("blessing", "in place of a legal notice <here is a blessing>"),
    ("artistic", "under the <same terms as perl> itself"),
    ("php", "this product <includes php software> freely available"),
    (
        "fsfap",
        "permitted in any <medium without royalty> provided the copyright notice",
    ),
    ("commons-clause", "does not grant to you the <right to sell the software>"),
    (
        "elastic-2.0",
        "not provide the software to third parties as a <hosted or managed service>",
    ),
)

# URLs of license texts.
_URLS = (
    ("mit", "<opensource org> licenses? mit(?: license)?"),
    ("isc", "<opensource org> licenses? isc"),
    ("bsd-2-clause", "<opensource org> licenses? bsd 2 clause"),
    ("bsd-3-clause", "<opensource org> licenses? bsd 3 clause"),
    ("apache-2.0", "<apache org licenses> license 2 0"),
    ("gpl", "<gnu org> (?:licenses|copyleft) gpl"),
    ("gpl-2.0", "<gnu org> licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "<gnu org> licenses gpl 3 0"),
    ("lgpl", "<gnu org> (?:licenses (?:old licenses )?lgpl|copyleft lesser)"),
    ("agpl-3.0", "<gnu org> licenses agpl"),
    ("gfdl", "<gnu org> (?:licenses|copyleft) fdl"),
    ("mpl-2.0", "<mozilla org> (?:en us )?mpl 2 0"),
    ("epl-1.0", "<eclipse org legal> epl v10"),
    ("epl-2.0", "<eclipse org legal> epl (?:2 0|v20)"),
    ("bsl-1.0", "<boost org> license 1 0"),
    ("ofl", "<scripts sil org> ofl"),
    ("unlicense", "<unlicense org>"),
    ("cc-by", "<creativecommons org> licenses by"),
    ("cc-by-sa", "<creativecommons org> licenses by sa"),
    ("cc-by-nd", "<creativecommons org> licenses by nd"),
    ("cc-by-nc", "<creativecommons org> licenses by nc"),
    ("cc-by-nc-sa", "<creativecommons org> licenses by nc sa"),
    ("cc-by-nc-nd", "<creativecommons org> licenses by (?:nc nd|nd nc)"),
    ("cc0-1.0", "<creativecommons org> publicdomain zero"),
    ("public-domain", "<creativecommons org> publicdomain mark"),
    ("odbl", "<opendatacommons org> licenses odbl"),
    ("odc-by", "<opendatacommons org> licenses by"),
    ("pddl", "<opendatacommons org> licenses pddl"),
    ("ogl", "<nationalarchives gov uk> doc open government licence"),
)

# License names with a version or variant.
_VARIANTS = (
    ("mit-0", f"<mit> (?:0|no attribution)(?: {_LICENSE})"),
    ("apache-1.0", f"<apache> (?:software )?{_LICENSE} {_VERSION}1 0"),
    ("apache-1.1", f"<apache> (?:software )?{_LICENSE} {_VERSION}1 1"),
    ("apache-2.0", f"<apache> (?:software )?{_LICENSE} {_VERSION}2(?: 0)?"),
    ("apache-2.0", f"<apache> {_VERSION}2(?: 0)? {_LICENSE}d?"),
    ("gpl-1.0", f"<general public> {_LICENSE} (?:gpl )?{_VERSION}1(?: 0)?"),
    ("gpl-2.0", f"<general public> {_LICENSE} (?:gpl )?{_VERSION}2(?: 0)?"),
    ("gpl-3.0", f"<general public> {_LICENSE} (?:gpl )?{_VERSION}3(?: 0)?"),
    ("gpl-2.0-or-later", f"<general public> {_LICENSE} {_VERSION}2(?: 0)? {_LATER}"),
    ("gpl-3.0-or-later", f"<general public> {_LICENSE} {_VERSION}3(?: 0)? {_LATER}"),
    ("gpl-2.0", f"<gpl> {_VERSION}2(?: 0)?"),
    ("gpl-3.0", f"<gpl> {_VERSION}3(?: 0)?"),
    ("gpl-2.0-or-later", f"<gpl> {_VERSION}2(?: 0)? {_LATER}"),
    ("gpl-3.0-or-later", f"<gpl> {_VERSION}3(?: 0)? {_LATER}"),
    ("gpl-2.0", "<gplv2>"),
    ("gpl-3.0", "<gplv3>"),
    ("gpl-2.0-or-later", f"<gplv2> {_LATER}"),
    ("gpl-3.0-or-later", f"<gplv3> {_LATER}"),
    (
        "lgpl-2.0",
        f"<library general public> {_LICENSE} {_VERSION}2(?: 0)?(?: {_LATER})?",
    ),
    (
        "lgpl-2.1",
        f"<lesser general public> {_LICENSE} {_VERSION}2(?: [01])?(?: {_LATER})?",
    ),
    (
        "lgpl-3.0",
        f"<lesser general public> {_LICENSE} {_VERSION}3(?: 0)?(?: {_LATER})?",
    ),
    ("lgpl-2.1", f"<lgpl> {_VERSION}2 1"),
    ("lgpl-3.0", f"<lgpl> {_VERSION}3(?: 0)?"),
    ("lgpl-2.1", "<lgplv2> 1"),
    ("lgpl-3.0", "<lgplv3>"),
    (
        "agpl-3.0",
        f"<affero general public> {_LICENSE} {_VERSION}3(?: 0)?(?: {_LATER})?",
    ),
    ("agpl-3.0", f"<agpl> {_VERSION}3(?: 0)?"),
    ("agpl-3.0", "<agplv3>"),
    ("gfdl-1.2", f"<free documentation> {_LICENSE} {_VERSION}1 2"),
    ("gfdl-1.3", f"<free documentation> {_LICENSE} {_VERSION}1 3"),
    ("0bsd", "(?:zero|0) <clause bsd>"),
    ("0bsd", "<bsd zero clause>"),
    ("bsd-2-clause", "<bsd> (?:2|two) clause"),
    ("bsd-2-clause", "(?:(?:2|two) clause|simplified) <bsd>"),
    ("bsd-2-clause", f"<freebsd> {_LICENSE}"),
    ("bsd-3-clause", "<bsd> (?:3|three) clause"),
    ("bsd-3-clause", f"(?:(?:3|three) clause|new|modified|revised) <bsd> {_LICENSE}"),
    ("bsd-4-clause", "<bsd> (?:4|four) clause"),
    ("bsd-4-clause", f"(?:(?:4|four) clause|original|old) <bsd> {_LICENSE}"),
    ("mpl-1.1", f"<mozilla public> {_LICENSE} {_VERSION}1 1"),
    ("mpl-2.0", f"<mozilla public> {_LICENSE} {_VERSION}2(?: 0)?"),
    ("mpl-2.0", f"<mpl> {_VERSION}2 0"),
    ("epl-1.0", f"<eclipse public> {_LICENSE} {_VERSION}1(?: 0)?"),
    ("epl-2.0", f"<eclipse public> {_LICENSE} {_VERSION}2(?: 0)?"),
    ("cddl-1.0", f"<cddl> {_VERSION}1 0"),
    ("cddl-1.1", f"<cddl> {_VERSION}1 1"),
    ("eupl-1.1", f"<eupl> {_VERSION}1 1"),
    ("eupl-1.2", f"<eupl> {_VERSION}1 2"),
    ("artistic-1.0", f"<artistic> {_LICENSE} {_VERSION}1 0"),
    ("artistic-2.0", f"<artistic> {_LICENSE} {_VERSION}2 0"),
    ("ofl-1.1", f"<open font> {_LICENSE} {_VERSION}1 1"),
    ("cecill-b", "<cecill b>"),
    ("cecill-c", "<cecill c>"),
    ("elastic-2.0", f"<elastic> {_LICENSE} {_VERSION}2(?: 0)?"),
    ("cc-by", "<cc by> [1-4] [05]"),
    ("cc-by-sa", "<cc by sa>"),
    ("cc-by-nd", "<cc by nd>"),
    ("cc-by-nc", "<cc by nc>"),
    ("cc-by-nc-sa", "<cc by nc sa>"),
    ("cc-by-nc-nd", "<cc by nc nd>"),
    ("cc-by", "<creative commons attribution>"),
    ("cc-by-sa", "<creative commons attribution> share ?alike"),
    ("cc-by-nd", f"<creative commons attribution> {_NODERIVATIVES}"),
    ("cc-by-nc", f"<creative commons attribution> {_NONCOMMERCIAL}"),
    ("cc-by-nc-sa", f"<creative commons attribution> {_NONCOMMERCIAL} share ?alike"),
    (
        "cc-by-nc-nd",
        f"<creative commons attribution> {_NONCOMMERCIAL} {_NODERIVATIVES}",
    ),
    (
        "cc-by",
        "<creative commons> (?:lizenz )?(?:namensnennung|atribución|reconocimiento)",
    ),
    (
        "cc-by-sa",
        "<creative commons> (?:lizenz )?namensnennung weitergabe unter gleichen",
    ),
    ("cc-by-sa", "<creative commons> (?:atribución|reconocimiento) compartir ?igual"),
    ("cc-by-sa", "<creative commons attribution> partage dans les mêmes conditions"),
    ("cc-by-nc", "<creative commons> (?:lizenz )?namensnennung nicht ?kommerziell"),
    ("cc-by-nc", "<creative commons> (?:atribución|reconocimiento) no ?comercial"),
    ("cc-by-nc", "<creative commons attribution> pas d[ ’]utilisation commerciale"),
    ("cc0-1.0", "<cc0> (?:1 0|universal|public domain|license)"),
    ("cc0-1.0", "<creative commons> (?:zero|cc0)"),
)

# Unversioned license names.
_NAMES = (
    ("mit", "<mit license>"),
    ("apache", "<apache license>"),
    ("gpl", "<general public license>"),
    ("mit", "<mit> (?:licence|licen[cs]ed|lizenz)"),
    ("mit", f"<expat> {_LICENSE}"),
    ("mit", "(?:sous licence|bajo (?:la )?licencia) <mit>"),
    ("apache", f"<apache> (?:licence|licen[cs]ed|lizenz|software {_LICENSE})"),
    ("gpl", "<general public licence>"),
    ("gpl", "(?:gnu|under the) <gpl>"),
    ("gpl", f"<gpl> {_LICENSE}d?"),
    ("gpl", "<licence publique générale>"),
    ("gpl", "<licencia pública general>"),
    ("lgpl", f"(?:lesser|library) <general public> {_LICENSE}"),
    ("lgpl", "(?:gnu|under the) <lgpl>"),
    ("agpl", f"<affero> (?:general public {_LICENSE}|gpl)"),
    ("agpl", "(?:gnu|under the) <agpl>"),
    ("gfdl", f"<free documentation> {_LICENSE}"),
    ("bsd", f"<bsd> (?:style )?{_LICENSE}d?"),
    ("isc", f"<isc> {_LICENSE}d?"),
    ("x11", f"<x11> {_LICENSE}"),
    ("zlib", f"<zlib> (?:libpng )?{_LICENSE}"),
    ("ncsa", f"<ncsa> open source {_LICENSE}"),
    ("mpl", f"<mozilla public> {_LICENSE}"),
    ("epl", f"<eclipse public> {_LICENSE}"),
    ("cpl", f"<common public> {_LICENSE}"),
    ("cddl", f"<common development and distribution> {_LICENSE}"),
    ("eupl", f"<european union public> {_LICENSE}"),
    ("cecill", f"(?:{_LICENSE}|under the|governed by the) <cecill>"),
    ("afl", f"<academic free> {_LICENSE}"),
    ("osl", f"<open software> {_LICENSE}"),
    ("ecl", f"<educational community> {_LICENSE}"),
    ("upl", f"<universal permissive> {_LICENSE}"),
    ("bsl-1.0", f"<boost software> {_LICENSE}"),
    ("ms-pl", f"<microsoft public> {_LICENSE}"),
    ("ms-rl", f"<microsoft reciprocal> {_LICENSE}"),
    ("apsl", f"<apple public source> {_LICENSE}"),
    ("psf", f"<python software foundation> {_LICENSE}"),
    ("php", f"<php> {_LICENSE}"),
    ("postgresql", f"<postgresql> {_LICENSE}"),
    ("openssl", f"<openssl> {_LICENSE}"),
    ("lppl", f"<latex project public> {_LICENSE}"),
    ("artistic", f"(?:perl|under the) <artistic> {_LICENSE}"),
    ("ofl", f"<open font> {_LICENSE}"),
    ("blueoak", f"<blue oak model> {_LICENSE}"),
    ("mulanpsl", f"<mulan> (?:psl|permissive software {_LICENSE})"),
    ("w3c", f"<w3c> (?:software|document) (?:notice and |and document )?{_LICENSE}"),
    ("wtfpl", "<wtfpl>"),
    ("unlicense", "(?:the|under) <unlicense>"),
    ("odbl", f"<open database> {_LICENSE}"),
    ("odc-by", f"<open data commons attribution> {_LICENSE}"),
    ("pddl", f"<public domain dedication and> {_LICENSE}"),
    ("cdla", f"<community data> {_LICENSE} agreement"),
    ("ogl", f"<open government> {_LICENSE}"),
    ("etalab", "<licence ouverte>(?: etalab| open licence)"),
    ("dl-de", "<datenlizenz deutschland>"),
    ("sspl", f"<server side public> {_LICENSE}"),
    ("busl", f"<business source> {_LICENSE}"),
    (
        "polyform",
        f"<polyform> (?:{_NONCOMMERCIAL}|shield|strict|small business|perimeter)",
    ),
    ("commons-clause", f"<commons clause> {_LICENSE} condition"),
    ("openrail", f"<openrail> (?:m )?{_LICENSE}"),
    (
        "public-domain",
        "(?:released|dedicated|placed|is|are) (?:in|into|to) the <public domain>",
    ),
    ("public-domain", "(?:werk|text) ist <gemeinfrei>"),
)

# Rights reservations and usage restrictions that do not name a license.
_RESERVATIONS = (
    ("all-rights-reserved", "<all rights reserved>"),
    ("all-rights-reserved", "<alle rechte vorbehalten>"),
    ("all-rights-reserved", "<tous droits> r[ée]serv[ée]s"),
    ("all-rights-reserved", "todos los <derechos reservados>"),
    ("all-rights-reserved", "todos os <direitos reservados>"),
    ("all-rights-reserved", "tutti i <diritti riservati>"),
    ("all-rights-reserved", "<alle rechten voorbehouden>"),
    ("proprietary", "<proprietary> (?:and )?confidential"),
    ("proprietary", "<confidential and proprietary>"),
    (
        "proprietary",
        f"unauthori[sz]ed (?:copying|reproduction) {_GAP}<strictly prohibited>",
    ),
    ("proprietary", f"no part of this {_GAP}<may be reproduced>"),
    (
        "proprietary",
        f"<may not be> (?:copied|reproduced|redistributed) {_GAP}written permission",
    ),
    ("proprietary", f"<end user> {_LICENSE} agreement"),
    ("non-commercial", f"for (?:personal (?:and )?)?{_NONCOMMERCIAL} <use only>"),
    ("non-commercial", "for (?:academic|research|educational) <purposes only>"),
    (
        "no-training",
        "<not be used> (?:to train|for training) (?:ai|machine learning|language)",
    ),
    (
        "no-training",
        "<text and data mining> (?:rights )?(?:are|is) (?:reserved|prohibited)",
    ),
)

# Fallback patterns for license terms that no other rule identifies.
_HINTS = (
    ("unknown-license", rf"<licensed under> (?:the |an? )?(?:\S+ ){{1,5}}?{_LICENSE}"),
    ("unknown-license", rf"<released under> (?:the |an? )?(?:\S+ ){{1,5}}?{_LICENSE}"),
    (
        "unknown-license",
        rf"<under the terms of> (?:the |an? )?(?:\S+ ){{1,5}}?{_LICENSE}",
    ),
    ("unknown-license", r"<spdx license identifier> \S+"),
    ("unknown-license", "<some rights reserved>"),
    ("creative-commons", f"<creative commons> {_LICENSE}"),
    ("copyright", "<copyright> (?:c |© ?)?(?:19|20)[0-9][0-9]"),
)


class Rule(NamedTuple):
    """A detection rule. Its ``priority`` (at most 100) is also the confidence of its matches."""

    label: str | None
    priority: int
    keyword: str
    pattern: str

    @classmethod
    def parse(cls, label: str | None, priority: int, marked_pattern: str) -> "Rule":
        """Build a rule from a pattern whose keyword is enclosed in angle brackets."""
        prefix, keyword, suffix = re.fullmatch(
            "(.*)<([^<>]+)>(.*)", marked_pattern
        ).groups()
        return cls(label, priority, keyword, prefix + keyword + suffix)


RULES = tuple(
    Rule.parse(label, priority, marked_pattern)
    for priority, rule_group in (
        (100, _SPDX_TAGS),
        (95, _NEGATIONS),
        (90, _PASSAGES),
        (80, _URLS),
        (70, _VARIANTS),
        (50, _NAMES),
        (40, _RESERVATIONS),
        (20, _HINTS),
    )
    for label, marked_pattern in rule_group
)
