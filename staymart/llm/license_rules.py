"""Detection rules for software, content and data licenses.

Patterns match whole words in normalized text (lowercase words joined by single spaces), so "Apache-2.0" becomes
``apache 2 0``. In each signature, angle brackets mark the prefilter keyword: a literal that every match contains at
the start of a word. The quoted phrases are taken from the names and text of the public licenses themselves.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple


class Rule(NamedTuple):
    """A regular expression that is evaluated only on texts containing a word that starts with ``keyword``."""

    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float


def build_rule_tier(
    priority: int, confidence: float, signatures: Mapping[str, Sequence[str]]
) -> tuple[Rule, ...]:
    """Build rules with the same priority and confidence from a mapping of labels to signatures."""
    keyword_regex = re.compile(r"<([a-z0-9 ]+)>")
    return tuple(
        Rule(
            label,
            keyword_regex.search(signature)[1],
            keyword_regex.sub(r"\1", signature),
            priority,
            confidence,
        )
        for label, label_signatures in signatures.items()
        for signature in label_signatures
    )


_SPDX_TAG = "<spdx> license identifier"
_LICENSE = "licen[cs]e"
_VERSION = "(?:version |v ?)?"
_VERSION_SUFFIX = "(?: only| or later)?"
_GNU = f"<general public> {_LICENSE}"
_PUBLISHED_BY_FSF = "(?:as published by the free software foundation )?(?:either )?"
_CC_ATTRIBUTION = "<creative commons> attribution"
_NON_COMMERCIAL = "non ?commercial"
_SHARE_ALIKE = "share ?alike"
_NO_DERIVATIVES = "no ?deriv(?:s|atives|ative works)"

# Machine-readable SPDX tags identify the license unambiguously.
SPDX_TAG_RULES = build_rule_tier(
    5,
    1.0,
    {
        "afl": [f"{_SPDX_TAG} afl [1-3] [0-2]"],
        "agpl": [f"{_SPDX_TAG} agpl [13] 0{_VERSION_SUFFIX}"],
        "apache": [f"{_SPDX_TAG} apache (?:1 [01]|2 0)(?: with llvm exception)?"],
        "artistic": [f"{_SPDX_TAG} artistic [12] 0(?: perl)?"],
        "blue-oak": [f"{_SPDX_TAG} blueoak 1 0 0"],
        "boost": [f"{_SPDX_TAG} bsl 1 0"],
        "bsd": [
            f"{_SPDX_TAG} bsd [1-4] clause(?: clear| patent)?",
            f"{_SPDX_TAG} 0bsd",
        ],
        "busl": [f"{_SPDX_TAG} busl 1 1"],
        "cc-by": [f"{_SPDX_TAG} cc by [1-4] [05]"],
        "cc-by-nc": [f"{_SPDX_TAG} cc by nc [1-4] [05]"],
        "cc-by-nc-nd": [f"{_SPDX_TAG} cc by nc nd [1-4] [05]"],
        "cc-by-nc-sa": [f"{_SPDX_TAG} cc by nc sa [1-4] [05]"],
        "cc-by-nd": [f"{_SPDX_TAG} cc by nd [1-4] [05]"],
        "cc-by-sa": [f"{_SPDX_TAG} cc by sa [1-4] [05]"],
        "cc0": [f"{_SPDX_TAG} cc0 1 0"],
        "cddl": [f"{_SPDX_TAG} cddl 1 [01]"],
        "cecill": [f"{_SPDX_TAG} cecill (?:[12] [01]|b|c)"],
        "elastic": [f"{_SPDX_TAG} elastic 2 0"],
        "epl": [f"{_SPDX_TAG} epl [12] 0"],
        "eupl": [f"{_SPDX_TAG} eupl 1 [0-2]"],
        "gfdl": [f"{_SPDX_TAG} gfdl 1 [1-3]{_VERSION_SUFFIX}"],
        "gpl": [
            f"{_SPDX_TAG} gpl [1-3] 0{_VERSION_SUFFIX}(?: with linux syscall note)?"
        ],
        "isc": [f"{_SPDX_TAG} isc"],
        "lgpl": [f"{_SPDX_TAG} lgpl (?:2 [01]|3 0){_VERSION_SUFFIX}"],
        "lppl": [f"{_SPDX_TAG} lppl 1 [0-3][ac]?"],
        "mit": [f"{_SPDX_TAG} mit(?: 0)?"],
        "mpl": [f"{_SPDX_TAG} mpl (?:1 [01]|2 0)"],
        "ms-pl": [f"{_SPDX_TAG} ms pl"],
        "mulan": [f"{_SPDX_TAG} mulanpsl [12] 0"],
        "ncsa": [f"{_SPDX_TAG} ncsa"],
        "odbl": [f"{_SPDX_TAG} odbl 1 0"],
        "ofl": [f"{_SPDX_TAG} ofl 1 [01]"],
        "openssl": [f"{_SPDX_TAG} openssl"],
        "osl": [f"{_SPDX_TAG} osl [1-3] [01]"],
        "postgresql": [f"{_SPDX_TAG} postgresql"],
        "psf": [f"{_SPDX_TAG} (?:psf|python) 2 0"],
        "sspl": [f"{_SPDX_TAG} sspl 1 0"],
        "unlicense": [f"{_SPDX_TAG} unlicense"],
        "upl": [f"{_SPDX_TAG} upl 1 0"],
        "wtfpl": [f"{_SPDX_TAG} wtfpl"],
        "zlib": [f"{_SPDX_TAG} zlib"],
    },
)

# Excerpts from license texts and their standard notices.
LICENSE_TEXT_RULES = build_rule_tier(
    4,
    0.95,
    {
        "agpl": [
            f"under the terms of the gnu <affero> general public {_LICENSE}",
            "all users <interacting with it remotely> through a computer network",
        ],
        "apache": [
            f"licensed under the <apache> {_LICENSE} {_VERSION}2(?: 0)?",
            "licensed to the <apache> software foundation asf under one or more contributor license agreements",
            "this product includes software developed (?:at|by) the <apache> software foundation",
            f"distributed under the {_LICENSE} is distributed on an <as is basis> without warranties or conditions",
        ],
        "artistic": [
            "maintains some semblance of <artistic> control over the development of (?:the|that) package",
            "(?:redistribute it and or modify it )?under the same terms as <perl itself>",
        ],
        "beerware": [
            "you think this stuff is worth it you can <buy me a beer> in return"
        ],
        "boost": [
            f"distributed under the <boost software> {_LICENSE} {_VERSION}1 0",
            "granted free of charge to any <person or organization> obtaining a copy of the software and accompanying",
        ],
        "bsd": [
            "<redistribution> and use in source and binary forms with or without modification are permitted",
            "<redistributions> of source code must retain the above copyright notice",
            "<redistributions> in binary form must reproduce the above copyright notice",
            r"neither the names? of (?:\w+ ){1,12}may be used to <endorse or promote> products derived",
            "all <advertising materials> mentioning features or use of this software must display",
        ],
        "busl": [
            "effective on the <change date> or the fourth anniversary of the first publicly available distribution"
        ],
        "cc-by": [
            f"this work is licensed under (?:a|the) {_CC_ATTRIBUTION} [1-4] [05]"
        ],
        "cc-by-sa": [f"text is available under the {_CC_ATTRIBUTION} {_SHARE_ALIKE}"],
        "cc0": [
            r"to the extent possible under law (?:\w+ ){1,12}<waived all copyright> and related"
        ],
        "cddl": [
            f"subject to the terms of the <common development> and distribution {_LICENSE}"
        ],
        "commons-clause": [
            f"the {_LICENSE} does not grant to you the <right to sell> the software"
        ],
        "elastic": [
            "you may not provide the software to third parties as a <hosted or managed> service"
        ],
        "epl": [
            f"made available under the terms of the <eclipse public> {_LICENSE}(?: {_VERSION}[12] 0)?"
        ],
        "eupl": [f"licensed under the <eupl>(?: {_VERSION}1 [0-2])?"],
        "gfdl": [
            "permission is granted to copy distribute and or <modify this document> under the terms of the gnu",
            "with no <invariant sections> (?:with )?no front cover texts and (?:with )?no back cover texts",
        ],
        "gpl": [
            f"modify it under the terms of the gnu {_GNU}",
            f"you should have received a copy of the gnu {_GNU}",
            f"see the gnu {_GNU} for more details",
        ],
        "isc": [
            "permission to use copy modify and(?: or)? distribute this software for any purpose <with or without fee>"
        ],
        "json": ["the software shall be used for <good not evil>"],
        "lgpl": [
            f"modify it under the terms of the gnu (?:lesser|library) {_GNU}",
            f"you should have received a copy of the gnu (?:lesser|library) {_GNU}",
        ],
        "mit": [
            "permission is <hereby granted> free of charge to any person obtaining a copy",
            "this permission notice shall be included in all copies or <substantial portions> of the software",
            f"use of this source code is governed by an? <mit style> {_LICENSE}",
        ],
        "mpl": [
            f"this source code form is subject to the terms of the <mozilla> public {_LICENSE}",
            "if a copy of the <mpl> was not distributed with this file",
        ],
        "ms-pl": [
            f"this {_LICENSE} governs use of the <accompanying software> if you use the software you accept"
        ],
        "ncsa": [
            "to <deal with the software> without restriction including without limitation the rights"
        ],
        "ofl": [
            "the <font software> modified or unmodified in part or in whole must be distributed entirely under"
        ],
        "ogl": [
            f"contains public sector information licensed under the <open government> {_LICENSE}"
        ],
        "openssl": [
            "includes software developed by the <openssl> project for use in the openssl toolkit"
        ],
        "postgresql": [
            "for any purpose without fee and without a <written agreement> is hereby granted"
        ],
        "proprietary": [
            "unauthori[sz]ed <copying of this file> via any medium is strictly prohibited",
            r"<no part of this> (?:\w+ ){1,3}may be (?:reproduced|copied|distributed)",
            r"may not be (?:\w+ ){1,8}without (?:the )?(?:prior |express )+<written> (?:permission|consent)",
        ],
        "psf": [
            "<psf> hereby grants licensee a nonexclusive royalty free world wide license"
        ],
        "sspl": [
            "you must make the <service source code> available via network download to everyone"
        ],
        "unicode": [
            "to any person obtaining a copy of the <unicode data files> and any associated documentation"
        ],
        "unlicense": [
            "this is free and <unencumbered> software released into the public domain"
        ],
        "zlib": [
            "the origin of this software must not be <misrepresented>",
            "<altered source> versions must be plainly marked as such",
        ],
    },
)

# URLs where the licenses are published.
URL_RULES = build_rule_tier(
    3,
    0.9,
    {
        "agpl": ["<gnu org> licenses agpl(?: 3 0)?"],
        "apache": [
            "<apache> org licenses(?: license (?:1 1|2 0))?",
            "<opensource org> licenses? apache 2 0",
        ],
        "artistic": ["<opensource org> licenses? artistic(?: license)?(?: [12] 0)?"],
        "boost": ["<boost org> license 1 0 txt"],
        "bsd": ["<opensource org> licenses? bsd(?: [23] clause| license)"],
        "cc-by": ["<creativecommons> org licenses by [1-4] [05]"],
        "cc-by-nc": ["<creativecommons> org licenses by nc [1-4] [05]"],
        "cc-by-nc-nd": ["<creativecommons> org licenses by (?:nc nd|nd nc) [1-4] [05]"],
        "cc-by-nc-sa": ["<creativecommons> org licenses by nc sa [1-4] [05]"],
        "cc-by-nd": ["<creativecommons> org licenses by nd [1-4] [05]"],
        "cc-by-sa": ["<creativecommons> org licenses by sa [1-4] [05]"],
        "cc0": ["<creativecommons> org publicdomain zero 1 0"],
        "cddl": ["<opensource org> licenses? cddl(?: 1 0)?"],
        "cdla": ["<cdla> (?:dev|io) (?:permissive|sharing) [12] 0"],
        "cecill": ["<cecill> info"],
        "elastic": ["<elastic> co licensing elastic license"],
        "epl": ["<eclipse org> legal epl (?:v10|v20|2 0)"],
        "gfdl": ["<gnu org> (?:licenses|copyleft) fdl(?: 1 [1-3])?"],
        "gpl": ["<gnu org> (?:licenses|copyleft) (?:old licenses )?gpl(?: [1-3] 0)?"],
        "isc": ["<opensource org> licenses? isc"],
        "lgpl": [
            "<gnu org> (?:licenses|copyleft) (?:old licenses )?(?:lgpl|lesser)(?: [23] [01])?"
        ],
        "lppl": ["<latex project> org lppl"],
        "mit": [
            "<opensource org> licenses? mit(?: license)?",
            "<choosealicense> com licenses mit",
        ],
        "mpl": ["<mozilla> org (?:en us )?mpl(?: [12] [01])?"],
        "odbl": ["<opendatacommons> org licenses odbl"],
        "odc-by": ["<opendatacommons> org licenses by"],
        "ofl": ["scripts <sil org> ofl", "<openfontlicense> org"],
        "ogl": ["<nationalarchives> gov uk doc open government licence"],
        "pddl": ["<opendatacommons> org licenses pddl"],
        "polyform": ["<polyformproject> org licenses"],
        "public-domain": ["<creativecommons> org publicdomain mark 1 0"],
        "unlicense": ["<unlicense> org"],
        "w3c": [
            r"<w3 org> consortium legal (?:20\d\d )?copyright (?:software|documents)"
        ],
        "wtfpl": ["<wtfpl> net"],
        "zlib": ["<opensource org> licenses? zlib"],
    },
)

# Full license names, plus abbreviations disambiguated by a version number or a verb such as "licensed".
NAME_RULES = build_rule_tier(
    2,
    0.8,
    {
        "afl": [f"<academic free> {_LICENSE}(?: {_VERSION}[1-3] [0-2])?"],
        "agpl": [
            f"(?:gnu )?<affero> (?:general public {_LICENSE}|gpl)(?: {_PUBLISHED_BY_FSF}{_VERSION}[13](?: 0)?{_VERSION_SUFFIX})?",
            f"<agpl> ?{_VERSION}3(?: 0)?{_VERSION_SUFFIX}",
        ],
        "apache": [
            f"<apache> (?:software )?{_LICENSE} {_VERSION}[12](?: [01])?",
            f"<apache> {_VERSION}2(?: 0)? {_LICENSE}d?",
        ],
        "apsl": [f"<apple public> source {_LICENSE}"],
        "artistic": [f"(?:perl |clarified )?<artistic> {_LICENSE} {_VERSION}[12] 0"],
        "beerware": [f"the <beer> ?ware {_LICENSE}"],
        "blue-oak": [f"<blue oak> model {_LICENSE}"],
        "boost": [f"<boost software> {_LICENSE}"],
        "bsd": [
            "<bsd> (?:[0-4]|zero|two|three|four) clause",
            "(?:[0-4]|zero|two|three|four) clause <bsd>",
            f"(?:new|modified|revised|simplified|original) <bsd> {_LICENSE}",
        ],
        "busl": [f"<business source> {_LICENSE}"],
        "cc-by": [
            f"{_CC_ATTRIBUTION}(?: [1-4] [05])?(?: international| unported| generic)?",
            "<cc by> [1-4] [05]",
        ],
        "cc-by-nc": [
            f"{_CC_ATTRIBUTION} {_NON_COMMERCIAL}",
            "<cc by> nc(?: [1-4] [05])?",
        ],
        "cc-by-nc-nd": [
            f"{_CC_ATTRIBUTION} {_NON_COMMERCIAL} {_NO_DERIVATIVES}",
            "<cc by> nc nd(?: [1-4] [05])?",
        ],
        "cc-by-nc-sa": [
            f"{_CC_ATTRIBUTION} {_NON_COMMERCIAL} {_SHARE_ALIKE}",
            "<cc by> nc sa(?: [1-4] [05])?",
        ],
        "cc-by-nd": [
            f"{_CC_ATTRIBUTION} {_NO_DERIVATIVES}",
            "<cc by> nd(?: [1-4] [05])?",
        ],
        "cc-by-sa": [f"{_CC_ATTRIBUTION} {_SHARE_ALIKE}", "<cc by> sa(?: [1-4] [05])?"],
        "cc0": [
            "<creative commons> (?:zero|cc0)",
            "<cc0> 1 0(?: universal)?(?: public domain dedication)?",
        ],
        "cddl": [
            f"<common development> and distribution {_LICENSE}",
            f"<cddl> {_VERSION}1 [01]",
        ],
        "cdla": [f"<community data> {_LICENSE} agreement"],
        "cecill": ["(?:licence|license|under the) <cecill>(?: [bc])?"],
        "commons-clause": [f"<commons clause> {_LICENSE} condition"],
        "cpl": [f"<common public> {_LICENSE}"],
        "ecl": [f"<educational community> {_LICENSE}"],
        "elastic": [f"<elastic> {_LICENSE}(?: {_VERSION}2(?: 0)?)?"],
        "epl": [f"<eclipse public> {_LICENSE}", f"<epl> {_VERSION}[12] 0"],
        "eupl": [f"<european union public> {_LICENSE}", f"<eupl> {_VERSION}1 [0-2]"],
        "free-art": [f"<free art> {_LICENSE}", "licence <art libre>"],
        "gfdl": [f"gnu <free documentation> {_LICENSE}", f"<gfdl> {_VERSION}1 [1-3]"],
        "gpl": [
            f"(?:gnu )?{_GNU} {_PUBLISHED_BY_FSF}{_VERSION}[1-3]",
            f"<gpl> ?{_VERSION}[1-3](?: 0)?{_VERSION_SUFFIX}",
            "(?:licensed|released|distributed) under the (?:gnu )?<gpl>",
        ],
        "hippocratic": [f"<hippocratic> {_LICENSE}"],
        "hpnd": ["<historical permission> notice and disclaimer"],
        "ipl": [f"<ibm public> {_LICENSE}"],
        "isc": [f"<isc> {_LICENSE}d?"],
        "lgpl": [
            f"(?:gnu )?(?:lesser|library) {_GNU}(?: {_PUBLISHED_BY_FSF}{_VERSION}[23](?: [01])?)?",
            f"<lgpl> ?{_VERSION}[23](?: [01])?{_VERSION_SUFFIX}",
        ],
        "lppl": [f"<latex project> public {_LICENSE}"],
        "mit": [
            f"(?:licensed|released|distributed|available) under (?:the |an )?<mit>(?: {_LICENSE})?",
            f"<expat> {_LICENSE}",
            f"(?:mit )?<x11> {_LICENSE}",
        ],
        "mpl": [f"<mozilla> public {_LICENSE}", f"<mpl> ?{_VERSION}[12](?: [01])?"],
        "ms-pl": [f"<microsoft public> {_LICENSE}"],
        "ms-rl": [f"<microsoft reciprocal> {_LICENSE}"],
        "mulan": [f"<mulan> (?:permissive software {_LICENSE}|psl)"],
        "ncsa": [f"(?:university of illinois )?<ncsa> open source {_LICENSE}"],
        "odbl": [f"<open database> {_LICENSE}", f"<odbl> {_VERSION}1 0"],
        "odc-by": [f"<open data commons> attribution {_LICENSE}"],
        "ofl": [f"(?:sil )?<open font> {_LICENSE}"],
        "ogl": [f"<open government> {_LICENSE}"],
        "openrail": [
            f"<responsible ai> {_LICENSE}",
            "(?:creativeml |bigscience )?<openrail>(?: m)?",
        ],
        "osl": [f"<open software> {_LICENSE} {_VERSION}[1-3] [01]"],
        "pddl": [f"<public domain> dedication and {_LICENSE}"],
        "polyform": [
            f"<polyform> (?:noncommercial|small business|shield|strict|perimeter) {_LICENSE}"
        ],
        "postgresql": [f"<postgresql> {_LICENSE}"],
        "proprietary": [
            f"<end user> {_LICENSE} agreement",
            "<proprietary> and confidential",
            "confidential and <proprietary>",
        ],
        "psf": [
            f"<python software> foundation {_LICENSE}",
            f"<psf> {_LICENSE} agreement",
        ],
        "public-domain": [
            "(?:released|placed|dedicated) (?:into|in|to) the <public domain>",
            "this (?:work|file|code|software|text) is in the <public domain>",
        ],
        "qpl": [f"<q public> {_LICENSE}"],
        "sleepycat": [f"<sleepycat> {_LICENSE}"],
        "sspl": [f"<server side public> {_LICENSE}"],
        "unicode": [f"<unicode> (?:inc )?{_LICENSE}(?: agreement)?"],
        "unlicense": ["the <unlicense>"],
        "upl": [f"<universal permissive> {_LICENSE}"],
        "w3c": [
            f"<w3c> (?:software|document)(?: and document)?(?: notice and)? {_LICENSE}"
        ],
        "zlib": [f"<zlib>(?: libpng)? {_LICENSE}"],
    },
)

# Bare mentions of the three most common licenses.
MENTION_RULES = build_rule_tier(
    1,
    0.6,
    {
        "mit": ["<mit license>"],
        "apache": ["<apache license>"],
        "gpl": ["<general public license>"],
    },
)

# Weak signals that suggest license terms without stating them explicitly.
HINT_RULES = build_rule_tier(
    0,
    0.3,
    {
        "agpl": ["<agpl>"],
        "apache": ["<apache> (?:licence|licen[cs]ed|style licen[cs]e)"],
        "bsd": [f"<bsd>(?: style| like)? {_LICENSE}d?"],
        "cc0": ["<cc0>"],
        "copyright": [r"<copyright> (?:c |© )?(?:19|20)\d\d(?: (?:19|20)\d\d)?"],
        "creative-commons": ["<creative commons>", "<some rights> reserved"],
        "gpl": ["(?:gnu )?<gpl>", "<general public> licence"],
        "lgpl": ["(?:gnu )?<lgpl>"],
        "mit": ["<mit> (?:licence|licen[cs]ed|style licen[cs]e)"],
        "non-commercial": [
            f"for (?:personal |research |educational )?(?:and )?{_NON_COMMERCIAL} (?:use|purposes) <only>"
        ],
        "proprietary": [
            "<all rights> reserved",
            "<alle rechte> vorbehalten",
            "<todos los derechos> reservados",
            "<tous droits> r(?:e|é)serv(?:e|é)s",
        ],
        "wtfpl": ["<wtfpl>"],
    },
)

RULES = (
    SPDX_TAG_RULES
    + LICENSE_TEXT_RULES
    + URL_RULES
    + NAME_RULES
    + MENTION_RULES
    + HINT_RULES
)
