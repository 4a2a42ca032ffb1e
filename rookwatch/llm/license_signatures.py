"""Signatures of well-known licences, in descending order of priority.

Each line has a label and a regular expression that matches normalised text: lower-case words joined
by single spaces, so `Apache-2.0` becomes `apache 2 0`. The word in angle brackets is the prefilter
keyword, which every match must contain; rare words are the most selective. Labels follow the SPDX
identifiers, without a trailing `.0`.
"""

import re
from typing import NamedTuple


class Signature(NamedTuple):
    """A `pattern` applied only to texts containing `keyword`. Pinned matches are always kept."""

    label: str
    keyword: str
    pattern: str
    confidence: float
    pinned: bool = False


def parse_signatures(
    table: str, confidence: float, pinned: bool = False
) -> list[Signature]:
    """Parse one signature per line of `table`, in the format described in the module docstring."""
    signatures = []
    for line in table.strip().splitlines():
        label, pattern = line.split(maxsplit=1)
        prefix, keyword, suffix = re.split(r"<(\w+)>", pattern)
        signatures.append(
            Signature(label, keyword, prefix + keyword + suffix, confidence, pinned)
        )
    return signatures


# Machine-readable SPDX tags.
_SPDX_TAGS = r"""
0bsd               <spdx> license identifier 0bsd
afl-3              <spdx> license identifier afl 3 0
agpl-3-or-later    <spdx> license identifier agpl 3 0 or later
agpl-3             <spdx> license identifier agpl 3 0( only)?
apache-1.1         <spdx> license identifier apache 1 1
apache-2-llvm      <spdx> license identifier apache 2 0 with llvm exception
apache-2           <spdx> license identifier apache 2 0
artistic-2         <spdx> license identifier artistic 2 0
bsd-2-clause       <spdx> license identifier bsd 2 clause
bsd-3-clause-clear <spdx> license identifier bsd 3 clause clear
bsd-3-clause       <spdx> license identifier bsd 3 clause
bsd-4-clause       <spdx> license identifier bsd 4 clause
bsl-1              <spdx> license identifier bsl 1 0
busl-1.1           <spdx> license identifier busl 1 1
cc0                <spdx> license identifier cc0 1 0
cddl               <spdx> license identifier cddl 1 [01]
epl-1              <spdx> license identifier epl 1 0
epl-2              <spdx> license identifier epl 2 0
eupl-1.2           <spdx> license identifier eupl 1 2
gpl-2-or-later     <spdx> license identifier gpl 2 0 or later
gpl-2              <spdx> license identifier gpl 2 0( only)?
gpl-3-or-later     <spdx> license identifier gpl 3 0 or later
gpl-3              <spdx> license identifier gpl 3 0( only)?
isc                <spdx> license identifier isc
lgpl-2.1-or-later  <spdx> license identifier lgpl 2 1 or later
lgpl-2.1           <spdx> license identifier lgpl 2 1( only)?
lgpl-3-or-later    <spdx> license identifier lgpl 3 0 or later
lgpl-3             <spdx> license identifier lgpl 3 0( only)?
mit-0              <spdx> license identifier mit 0
mit                <spdx> license identifier mit
mpl-2              <spdx> license identifier mpl 2 0
ncsa               <spdx> license identifier ncsa
ofl-1.1            <spdx> license identifier ofl 1 1
postgresql         <spdx> license identifier postgresql
unlicense          <spdx> license identifier unlicense
zlib               <spdx> license identifier zlib
"""

# Distinctive clauses that identify a licence's full text or standard notice.
_CLAUSES = r"""
agpl-3-or-later    gnu <affero> general public licen[sc]e( \S+){0,9} version 3( \S+){0,8} later( version)?
lgpl-3-or-later    gnu <lesser> general public licen[sc]e( \S+){0,9} version 3( \S+){0,8} later( version)?
lgpl-2.1-or-later  gnu <lesser> general public licen[sc]e( \S+){0,9} version 2 1( \S+){0,8} later( version)?
lgpl-2-or-later    <gnu> library general public licen[sc]e( \S+){0,9} version 2( \S+){0,8} later( version)?
gpl-3-or-later     <gnu> general public licen[sc]e( \S+){0,9} version 3( \S+){0,8} later( version)?
gpl-2-or-later     <gnu> general public licen[sc]e( \S+){0,9} version 2( \S+){0,8} later( version)?
agpl-3             ensure <cooperation> with the community in the case of network server software
gpl-3              gnu general public license is a free <copyleft> license for software and other kinds of works
gpl-2              gnu general public license is intended to <guarantee> your freedom to share and change free software
lgpl-3             gnu <lesser> general public license incorporates the terms and conditions of version 3 of the gnu general public license
gfdl               with no <invariant> sections no front cover texts
apache-2           <licensor> shall mean the copyright owner or entity authorized by the copyright owner
apache-2           licensed to the apache software foundation <asf> under one or more contributor license agreements
apache-1.1         the names <apache> and apache software foundation must not be used to endorse
mit                permission is <hereby> granted free of charge to any person obtaining a copy of this software
bsl-1              permission is <hereby> granted free of charge to any person or organization obtaining a copy
ncsa               to deal with the software without <restriction> including without limitation
x11                name of the x <consortium> shall not be used in advertising
isc                for any purpose with or without fee is <hereby> granted provided that the above copyright notice
0bsd               for any purpose with or without fee is <hereby> granted the software is provided as is
hpnd               and its documentation for any purpose (and without fee )?is <hereby> granted
bsd-4-clause       redistribution and use in source and <binary> forms( \S+){0,90} all advertising materials mentioning features(( \S+){0,60} endorse or promote products)?
bsd-3-clause       redistribution and use in source and <binary> forms( \S+){0,110} endorse or promote products
bsd-2-clause       redistribution and use in source and <binary> forms( \S+){0,90} provided with the distribution this software is provided
bsd-3-clause-clear no express or implied licenses to any party s <patent> rights are granted by this license
zlib               the origin of this software must not be <misrepresented>
unlicense          this is free and <unencumbered> software released into the public domain
beerware           you think this stuff is worth it you can buy me a <beer> in return
json               the software shall be used for good not <evil>
blessing           the author <disclaims> copyright to this source code in place of a legal notice
mpl-2              if a copy of the <mpl> was not distributed with this file
mpl-2              <incompatible> with secondary licenses as defined by the mozilla public license
artistic-1         copyright holder maintains some <semblance> of artistic control
artistic-2         copyright holder maintains some <artistic> control over the development
ofl-1.1            to <stimulate> worldwide development of collaborative font projects
openssl            this product includes software developed by the <openssl> project
php                this product includes <php> software freely available from
psf-2              this license agreement is between the python software foundation <psf>
postgresql         without fee and without a written agreement is <hereby> granted
unicode            obtaining a copy of the <unicode> data files
fsfap              are permitted in any medium without <royalty> provided the copyright notice and this notice
cc0                has <waived> all copyright and related or neighbou?ring rights
classpath          give you permission to link this library with independent <modules> to produce an executable
commons-clause     <commons> clause license condition( v1 0)?
"""

# URLs where licences are published.
_LICENSE_URLS = r"""
apache-2           <apache> org licenses license 2 0
apache-1.1         <apache> org licenses license 1 1
mit                <opensource> org licenses? mit( license)?
isc                <opensource> org licenses? isc
bsd-2-clause       <opensource> org licenses? bsd 2 clause
bsd-3-clause       <opensource> org licenses? bsd 3 clause
agpl-3             <gnu> org licenses agpl( 3 0)?
lgpl-3             <gnu> org licenses lgpl 3 0
lgpl-2.1           <gnu> org licenses (old licenses )?lgpl 2 1
gpl-3              <gnu> org licenses gpl 3 0
gpl-2              <gnu> org licenses (old licenses )?gpl 2 0
gfdl               <gnu> org (licenses|copyleft) fdl
mpl-2              <mozilla> org (\S+ \S+ )?mpl 2 0
epl-1              <eclipse> org legal epl v10
epl-2              <eclipse> org legal epl (v20|2 0)
bsl-1              <boost> org license 1 0
unlicense          <unlicense> org
ofl-1.1            scripts sil org <ofl>
odbl               <opendatacommons> org licenses odbl
odc-by             <opendatacommons> org licenses by
pddl               <opendatacommons> org licenses pddl
ogl-uk             <nationalarchives> gov uk doc open government licence
cc0                <creativecommons> org publicdomain zero
public-domain      <creativecommons> org (publicdomain mark|licenses publicdomain)
"""

# Versioned licence names. VERSION is a placeholder for an optional "version" or "v" prefix.
_NAMES = r"""
afl-2.1            <academic> free licen[sc]e VERSION2 1
afl-3              <academic> free licen[sc]e VERSION3( 0)?
agpl-3-or-later    (gnu )?<agpl> VERSION3( 0)? or (any )?later
agpl-3             (gnu )?<affero> (general public licen[sc]e|gpl) VERSION3( 0)?
agpl-3             version 3 of the gnu <affero> general public licen[sc]e
agpl-3             (gnu )?<agpl> VERSION3( 0)?
agpl-3             (gnu )?<agplv3>
apache-1.1         <apache> (software )?licen[sc]e VERSION1 1
apache-2-llvm      apache (licen[sc]e )?VERSION2( 0)? with <llvm> exceptions?
apache-2           <apache> (software |public )?licen[sc]e VERSION2( 0)?
apache-2           <apache> VERSION2( 0)? licen[sc]ed?
apache-2           (under|licen[sc]e|licencia) (the )?<apache> VERSION2( 0)?
apache-2           <apache> lizenz VERSION2( 0)?
apsl-2             <apple> public source licen[sc]e VERSION2( 0)?
artistic-1         <artistic> licen[sc]e VERSION1 0
artistic-2         <artistic> licen[sc]e VERSION2( 0)?
blueoak-1          blue <oak> model licen[sc]e( VERSION1 0 0)?
bsd-2-clause       <bsd> (2|two) clause( licen[sc]e)?
bsd-2-clause       ((2|two) clause|simplified) <bsd>( licen[sc]e)?
bsd-2-clause       <freebsd> licen[sc]e
bsd-3-clause-clear clear <bsd> licen[sc]e
bsd-3-clause       <bsd> (3|three) clause( licen[sc]e)?
bsd-3-clause       (3|three) clause <bsd>( licen[sc]e)?
bsd-3-clause       (new|modified|revised) <bsd> licen[sc]e
bsd-4-clause       <bsd> (4|four) clause( licen[sc]e)?
bsd-4-clause       ((4|four) clause|original) <bsd> licen[sc]e
0bsd               zero clause <bsd>( licen[sc]e)?
0bsd               <bsd> zero clause( licen[sc]e)?
bsl-1              <boost> software licen[sc]e( VERSION1 0)?
busl-1.1           business source <license>( VERSION1 1)?
cc0                (creative commons )?<cc0>( 1 0)?( universal)?( public domain dedication)?
cc0                creative <commons> zero
cddl               common development and distribution <license>( cddl)?( VERSION1 [01])?
cddl               <cddl> (VERSION1 [01]|licen[sc]e|header)
cdla-permissive    (community data license agreement|cdla) <permissive>
cdla-sharing       (community data license agreement|cdla) <sharing>
cecill-2.1         <cecill> (licen[sc]e )?VERSION2 1
cecill-b           <cecill> b
cecill-c           <cecill> c
cpal-1             common public <attribution> licen[sc]e
cpl-1              common public <license>( VERSION1 0)?
dl-de-by-2         <datenlizenz> deutschland namensnennung( VERSION2 0)?
dl-de-zero-2       <datenlizenz> deutschland zero( VERSION2 0)?
ecl-2              <educational> community licen[sc]e VERSION2( 0)?
elastic-2          <elastic> licen[sc]e VERSION2( 0)?
epl-1              <eclipse> public licen[sc]e VERSION1( 0)?
epl-1              <epl> VERSION1 0
epl-2              <eclipse> public licen[sc]e VERSION2( 0)?
epl-2              <epl> VERSION2 0
etalab-2           licence <ouverte> (open licence |etalab )?VERSION2 0
eupl-1.1           european union public <licence> (eupl )?VERSION1 1
eupl-1.1           <eupl> VERSION1 1
eupl-1.2           european union public <licence> (eupl )?VERSION1 2
eupl-1.2           <eupl> VERSION1 2
gfdl-1.2           <gnu> free documentation licen[sc]e VERSION1 2
gfdl-1.3           <gnu> free documentation licen[sc]e VERSION1 3
gfdl-1.3           <gfdl> VERSION1 3
gpl-1              <gnu> general public licen[sc]e VERSION1( 0)?
gpl-2-or-later     (gnu )?<gpl> VERSION2( 0)? or (any )?later
gpl-2-or-later     (gnu )?<gplv2> or (any )?later
gpl-2              <gnu> general public licen[sc]e (gpl )?VERSION2( 0)?
gpl-2              version 2 of the <gnu> general public licen[sc]e
gpl-2              (gnu )?<gpl> VERSION2( 0)?
gpl-2              (gnu )?<gplv2>
gpl-3-or-later     (gnu )?<gpl> VERSION3( 0)? or (any )?later
gpl-3-or-later     (gnu )?<gplv3> or (any )?later
gpl-3              <gnu> general public licen[sc]e (gpl )?VERSION3( 0)?
gpl-3              version 3 of the <gnu> general public licen[sc]e
gpl-3              (gnu )?<gpl> VERSION3( 0)?
gpl-3              (gnu )?<gplv3>
lgpl-2             <gnu> library general public licen[sc]e( VERSION2( 0)?)?
lgpl-2.1           (gnu )?<lesser> general public licen[sc]e (lgpl )?VERSION2 1
lgpl-2.1           version 2 1 of the gnu <lesser> general public licen[sc]e
lgpl-2.1           (gnu )?<lgpl> VERSION2 1
lgpl-2.1           (gnu )?<lgplv2> 1
lgpl-3             (gnu )?<lesser> general public licen[sc]e (lgpl )?VERSION3( 0)?
lgpl-3             version 3 of the gnu <lesser> general public licen[sc]e
lgpl-3             (gnu )?<lgpl> VERSION3( 0)?
lgpl-3             (gnu )?<lgplv3>
lppl-1.3           <latex> project public licen[sc]e (either )?VERSION1 3[abc]?
mit-0              mit no <attribution>( licen[sc]e)?
mpl-1.1            <mozilla> public licen[sc]e VERSION1 1
mpl-1.1            <mpl> VERSION1 1
mpl-2              <mozilla> public licen[sc]e VERSION2( 0)?
mpl-2              <mpl> VERSION2( 0)?
mulanpsl-2         <mulan> (psl|permissive software licen[sc]e) VERSION2
ofl-1.1            (sil )?open <font> licen[sc]e( VERSION1 1)?
oldap-2.8          <openldap> public licen[sc]e( VERSION2 8)?
osl-3              open software <license> (osl )?VERSION3( 0)?
psf-2              <python> software foundation licen[sc]e( VERSION2)?
sspl-1             server side public <license>( VERSION1)?
upl-1              universal <permissive> licen[sc]e( upl)?( VERSION1 0)?
zpl-2.1            <zope> public licen[sc]e (zpl )?VERSION2 1
"""

# Licence names without a version.
_FAMILIES = r"""
mit                <mit> (style |open source )?licen[sc]ed?
mit                (licen[sc]ed|released|distributed|available) under <mit>
mit                (licen[sc]e|licencia|licenza|licença) <mit>
mit                (unter der|die) mit <lizenz>
mit                <expat> licen[sc]e
x11                (mit )?<x11> licen[sc]e
isc                <isc> licen[sc]e
apache             <apache> (software )?(licen[sc]e|lizenz)
agpl               (gnu )?<affero> (general public licen[sc]e|gpl)
agpl               (gnu )?<agpl>
lgpl               (gnu )?<lesser> (general public licen[sc]e|gpl)
lgpl               (gnu )?<lgpl>
gpl                <gnu> (general public licen[sc]e|public licen[sc]e|gpl)
gpl                <gpl> (licen[sc]ed?|lizenz)
gpl                licence publique générale <gnu>
gpl                licencia pública general (de )?<gnu>
gfdl               <gnu> (free documentation licen[sc]e|fdl|lizenz für freie dokumentation)
gfdl               <gfdl>
bsd                <bsd> (style |like )?(licen[sc]ed?|lizenz)
bsd                redistribution and use in source and <binary> forms
mpl                <mozilla> public licen[sc]e
epl                <eclipse> public licen[sc]e
edl                <eclipse> distribution licen[sc]e
eupl               european union public <licence>
eupl               <eupl>
afl                <academic> free licen[sc]e
artistic           (perl|clarified) <artistic> licen[sc]e
artistic           under the same terms as <perl> itself
beerware           <beer> ware licen[sc]e
cecill             <cecill>
free-art           free art <license>
free-art           licence art <libre>
hippocratic        <hippocratic> licen[sc]e
ipl                <ibm> public licen[sc]e
libpng             <libpng> licen[sc]e
lppl               <latex> project public licen[sc]e
ms-pl              <microsoft> public licen[sc]e
ms-rl              microsoft <reciprocal> licen[sc]e
nasa               <nasa> open source agreement
ncsa               <ncsa> open source licen[sc]e
odbl               open <database> licen[sc]e
odbl               <odbl>
odc-by             open data <commons> attribution licen[sc]e
ogl-canada         open government <licence> canada
ogl-uk             open government <licence>
openrail           (creativeml |bigscience )?<openrail>
openssl            <openssl> licen[sc]e
opl                open <publication> licen[sc]e
pddl               public domain <dedication> and licen[sc]e
php                <php> licen[sc]e
polyform-nc        <polyform> noncommercial
polyform-shield    <polyform> shield
postgresql         <postgresql> licen[sc]e
qpl                q public <license>
sleepycat          <sleepycat> (public )?licen[sc]e
unicode            <unicode> (inc )?licen[sc]e( agreement)?
unlicense          the <unlicense>
vim                <vim> licen[sc]e
w3c                <w3c> (software|document)( and document)?( notice and)? licen[sc]e
wtfpl              <wtfpl>
zlib               <zlib> (libpng )?licen[sc]e
creative-commons   creative <commons> (licen[sc]e|lizenz)
public-domain      (released|placed|dedicated|put) (in|into|to) the public <domain>
public-domain      (work|file|code|text|image|software) is in the public <domain>
public-domain      public <domain> mark
public-domain      no known <copyright> restrictions
public-domain      (ist|sind) <gemeinfrei>
public-domain      (est|placée?) dans le <domaine> public
public-domain      (es de|está en el) <dominio> público
"""

# Notices that reserve rights or restrict use.
_RIGHTS_RESERVED_NOTICES = r"""
all-rights-reserved all rights <reserved>
all-rights-reserved alle rechte <vorbehalten>
all-rights-reserved tous <droits> r[ée]serv[ée]s
all-rights-reserved todos los derechos <reservados>
all-rights-reserved todos os direitos <reservados>
all-rights-reserved tutti i diritti (sono )?<riservati>
all-rights-reserved alle rechten <voorbehouden>
no-reproduction     no part of this( \S+){1,3} may be <reproduced>
no-reproduction     may not be published broadcast <rewritten> or redistributed
no-reproduction     unauthori[sz]ed (copying|reproduction|distribution)( \S+){0,8} <prohibited>
no-reproduction     <nachdruck> (verboten|nur mit genehmigung)
non-commercial      for (personal (and )?)?non <commercial> (use|purposes) only
non-commercial      for (personal (and )?)?<noncommercial> (use|purposes) only
non-commercial      not for <commercial> use
no-mining           text and data <mining> (is|are) (not permitted|prohibited|reserved)
proprietary         <proprietary> and confidential
proprietary         confidential and <proprietary>
proprietary         end user licen[sc]e <agreement>
"""

# Creative Commons condition codes, mapped to regexes for their names in several languages.
_CC_CONDITIONS = {
    "by": "attribution|namensnennung|paternité|atribución|reconocimiento",
    "nc": "non ?commercial|nicht ?kommerziell|pas d utilisation commerciale|no ?comercial",
    "nd": "no ?deriv(s|atives|ative works)|keine ?bearbeitung(en)?|pas de modification|sin ?derivadas",
    "sa": "share ?alike|weitergabe unter gleichen bedingungen|compartir ?igual",
}
_CC_COMBINATIONS = ("by nc nd", "by nc sa", "by nc", "by nd", "by sa", "by")
_CC_VERSIONS = {
    "-4": " v?4 0",
    "-3": " v?3 0",
    "-2.5": " v?2 5",
    "-2": " v?2 0",
    "": "",
}


def _build_creative_commons_table() -> str:
    """Build URL, abbreviation and name signatures for each condition combination and version."""
    lines = []
    for codes in _CC_COMBINATIONS:
        names = " ".join(f"({code}|{_CC_CONDITIONS[code]})" for code in codes.split())
        for suffix, version in _CC_VERSIONS.items():
            label = f"cc-{codes.replace(' ', '-')}{suffix}"
            lines.append(f"{label} <creativecommons> org licenses {codes}{version}")
            lines.append(f"{label} <cc> {codes}{version}")
            lines.append(
                f"{label} creative <commons> (licen[sc]e |lizenz )?{names}{version}"
            )
    return "\n".join(lines)


SIGNATURES = (
    *parse_signatures(_SPDX_TAGS, 1.0),
    *parse_signatures(_CLAUSES, 0.95),
    *parse_signatures(_LICENSE_URLS, 0.9),
    *parse_signatures(_build_creative_commons_table(), 0.85),
    *parse_signatures(_NAMES.replace("VERSION", "(version |v ?)?"), 0.85),
    *parse_signatures(_FAMILIES, 0.7),
    *parse_signatures(_RIGHTS_RESERVED_NOTICES, 0.6),
)
