"""Signatures for detecting licenses and usage restrictions, in priority order.

Each table row has a label, a list of keywords and a regular expression. A match must contain at least one keyword as a
whole word. Patterns run on normalized text (ASCII letters lowercased, words separated by single spaces), so "GPL-2.0"
becomes "gpl 2 0". The license family is the part of the label before the first hyphen.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Signature(NamedTuple):
    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float

    def whole_words(self) -> str:
        return f"(?<![^ ])(?:{self.pattern})(?![^ ])"


# Macros expanded in the patterns below. Normalized text is lowercase, so these cannot collide with literal words.
_SHORTHANDS = {
    "LICENSE": "licen[cs]e",
    "LICENSED": "licen[cs]ed",
    "VERSION": "(?:version |ver |v ?)?",
    "NONCOMMERCIAL": "non ?commercial",
    "NODERIVATIVES": "no ?deriv(?:atives|ative works|s)",
    "SHAREALIKE": "share ?alike",
    "FSF": "(?:as published by the free software foundation )?(?:either )?",
    "LATER": "(?: of the licen[cs]e)? or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    "GRANTED": "(?:licen[cs]ed|released|distributed|available|published) under(?: the terms of)?(?: the| an?)?",
}

# Excerpts from license texts and standard notices.
_LICENSE_PHRASES = """
agpl-3.0          network        specifically designed to ensure cooperation with the community in the case of network
apache-1.1        apache         this product includes software developed by the apache software foundation
apache-2.0        asf            licensed to the apache software foundation asf under one or more contributor
apache-2.0        apache         (?:www )?apache org licenses license 2 0
artistic-1.0      semblance      the copyright holder maintains some semblance of artistic control
artistic-2.0      artistic       the copyright holder maintains some artistic control over the development
beerware          beer           you think this stuff is worth it you can buy me a beer in return
blessing          blessing       in place of a legal notice here is a blessing
blueoak-1.0.0     contributors   as much permission to work with this software as possible while protecting contributors
boost-1.0         accompanying   obtaining a copy of the software and accompanying documentation covered by this LICENSE
bsd-4-clause      advertising    all advertising materials mentioning features or use of this software must display
bsd-3-clause      endorse        be used to endorse or promote products derived from this software without specific
bsd               redistribution redistribution and use in source and binary forms with or without modification
busl-1.1          licensor       the licensor may make an additional use grant
cc-0              waived         has waived all copyright and related or neighbou?ring rights
cc-0              dedicated      dedicated all copyright and related and neighbou?ring rights to this software
fsfap             royalty        with or without modification are permitted in any medium without royalty
gfdl              invariant      with no invariant sections no front cover texts and no back cover texts
gpl               copyleft       the gnu general public LICENSE is a free copyleft LICENSE
hpnd              hereby         this software and its documentation for any purpose and without fee is hereby granted
ijg               jpeg           this software is based in part on the work of the independent jpeg group
isc               hereby         distribute this software for any purpose with or without fee is hereby granted
json              evil           the software shall be used for good not evil
lgpl              lesser         this version of the gnu lesser general public LICENSE incorporates the terms
mit               hereby         permission is hereby granted free of charge to any person obtaining a copy of this
mpl-2.0           mpl            if a copy of the mpl was not distributed with this file
ms-pl             governs        this LICENSE governs use of the accompanying software
ofl-1.1           font           to any person obtaining a copy of the font software
openssl           openssl        this product includes software developed by the openssl project
php-3.01          php            this product includes php software freely available from
postgresql        hereby         for any purpose without fee and without a written agreement is hereby granted
python-2.0        psf            this LICENSE agreement is between the python software foundation psf
unicode           unicode        obtaining a copy of the unicode data files and any associated documentation
unlicense         unencumbered   this is free and unencumbered software released into the public domain
x11               consortium     the name of the x consortium shall not be used in advertising
zlib              misrepresented the origin of this software must not be misrepresented
cc-by-nc-nd       creativecommons creativecommons org licenses by (?:nc nd|nd nc)
cc-by-nc-sa       creativecommons creativecommons org licenses by nc sa
cc-by-nc          creativecommons creativecommons org licenses by nc
cc-by-nd          creativecommons creativecommons org licenses by nd
cc-by-sa          creativecommons creativecommons org licenses by sa
cc-by             creativecommons creativecommons org licenses by
cc-0              creativecommons creativecommons org publicdomain zero
public-domain     creativecommons creativecommons org publicdomain mark
agpl              gnu            gnu org licenses agpl
lgpl              gnu            gnu org (?:licenses|copyleft)(?: old licenses)? (?:lgpl|lesser)
gfdl              gnu            gnu org (?:licenses|copyleft)(?: old licenses)? fdl
gpl               gnu            gnu org (?:licenses|copyleft)(?: old licenses)? gpl
mit               opensource     opensource org licenses? mit
mpl-2.0           mozilla        mozilla org (?:en us )?mpl 2 0
epl-2.0           epl            eclipse org legal epl (?:2 0|v20)
epl-1.0           epl            eclipse org legal epl v10
odbl-1.0          opendatacommons opendatacommons org licenses odbl
ogl-uk            nationalarchives nationalarchives gov uk doc open government licence
"""

# License names and identifiers that specify a version or variant.
_VERSIONED_NAMES = """
agpl-3.0-or-later affero         (?:gnu )?affero general public LICENSE FSFVERSION3(?: 0)?LATER
agpl-3.0-or-later agpl,agplv3    (?:agpl VERSION3|agplv3)(?: 0)?LATER
agpl-3.0          affero         (?:gnu )?affero general public LICENSE FSFVERSION3(?: 0)?
agpl-3.0          agpl,agplv3    (?:agpl VERSION3|agplv3)(?: 0)?(?: only)?
agpl-1.0          agpl,affero    (?:affero general public LICENSE|agpl) VERSION1(?: 0)?
lgpl-3.0-or-later lesser         (?:gnu )?lesser general public LICENSE FSFVERSION3(?: 0)?LATER
lgpl-3.0-or-later lgpl,lgplv3    (?:lgpl VERSION3|lgplv3)(?: 0)?LATER
lgpl-2.1-or-later lesser         (?:gnu )?lesser general public LICENSE FSFVERSION2 1LATER
lgpl-2.1-or-later lgpl,lgplv2    (?:lgpl VERSION2|lgplv2) 1LATER
lgpl-2.0-or-later gnu            gnu library general public LICENSE FSFVERSION2(?: 0)?LATER
lgpl-3.0          lesser         (?:gnu )?lesser general public LICENSE FSFVERSION3(?: 0)?
lgpl-3.0          lgpl,lgplv3    (?:lgpl VERSION3|lgplv3)(?: 0)?(?: only)?
lgpl-2.1          lesser         (?:gnu )?lesser general public LICENSE FSFVERSION2 1
lgpl-2.1          lgpl,lgplv2    (?:lgpl VERSION2|lgplv2) 1(?: only)?
lgpl-2.0          gnu            gnu library general public LICENSE FSFVERSION2(?: 0)?
lgpl-2.0          lgpl,lgplv2    (?:lgpl VERSION2|lgplv2)(?: 0)?(?: only)?
gpl-2.0-classpath classpath      (?:gpl VERSION2|gplv2)(?: 0)?(?: only)? with(?: the)? classpath exception
gpl-3.0-or-later  license,licence (?:gnu )?general public LICENSE FSFVERSION3(?: 0)?LATER
gpl-3.0-or-later  gpl,gplv3,gpl3 (?:gpl VERSION3|gplv?3)(?: 0)?LATER
gpl-2.0-or-later  license,licence (?:gnu )?general public LICENSE FSFVERSION2(?: 0)?LATER
gpl-2.0-or-later  gpl,gplv2,gpl2 (?:gpl VERSION2|gplv?2)(?: 0)?LATER
gpl-3.0           license,licence (?:gnu )?general public LICENSE FSFVERSION3(?: 0)?
gpl-3.0           gnu            version 3(?: 0)? of the gnu (?:general public LICENSE|gpl)
gpl-3.0           gpl,gplv3,gpl3 (?:gnu )?(?:gpl VERSION3|gplv?3)(?: 0)?(?: only)?
gpl-2.0           license,licence (?:gnu )?general public LICENSE FSFVERSION2(?: 0)?
gpl-2.0           gnu            version 2(?: 0)? of the gnu (?:general public LICENSE|gpl)
gpl-2.0           gpl,gplv2,gpl2 (?:gnu )?(?:gpl VERSION2|gplv?2)(?: 0)?(?: only)?
gpl-1.0           gnu            gnu (?:general public LICENSE|gpl) FSFversion 1(?: 0)?
gfdl-1.3          gnu,gfdl       (?:gnu free documentation LICENSE|gnu fdl|gfdl) VERSION1 3
gfdl-1.2          gnu,gfdl       (?:gnu free documentation LICENSE|gnu fdl|gfdl) VERSION1 2
gfdl-1.1          gnu,gfdl       (?:gnu free documentation LICENSE|gnu fdl|gfdl) VERSION1 1
apache-2.0        apache         apache (?:software |public )?LICENSE VERSION2(?: 0)?
apache-2.0        apache         apache (?:VERSION2 0(?: LICENSE)?|VERSION2 LICENSE)
apache-1.1        apache         apache (?:software )?LICENSE VERSION1 1
apache-1.0        apache         apache (?:software )?LICENSE VERSION1 0
bsd-4-clause      bsd            (?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd(?= licen))(?: LICENSE)?
bsd-3-clause-clear bsd           bsd 3 clause clear(?: LICENSE)?|clear bsd LICENSE
bsd-3-clause      bsd            (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: LICENSE)?
bsd-3-clause      bsd            (?:new|modified|revised) bsd LICENSE
bsd-2-clause-patent bsd          bsd 2 clause (?:plus )?patent(?: LICENSE)?
bsd-2-clause      bsd            (?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: LICENSE)?
bsd-2-clause      bsd,freebsd    (?:simplified bsd|freebsd) LICENSE
bsd-0-clause      bsd,0bsd       (?:0bsd|bsd zero clause|zero clause bsd)(?: LICENSE)?
cc-by-nc-nd       cc             cc by (?:nc nd|nd nc)
cc-by-nc-sa       cc             cc by nc sa
cc-by-nc          cc             cc by nc
cc-by-nd          cc             cc by nd
cc-by-sa          cc             cc by sa
cc-by-nc-nd       attribution    (?:creative commons )?attribution NONCOMMERCIAL NODERIVATIVES
cc-by-nc-sa       attribution    (?:creative commons )?attribution NONCOMMERCIAL SHAREALIKE
cc-by-nc          attribution    (?:creative commons )?attribution NONCOMMERCIAL
cc-by-nd          attribution    (?:creative commons )?attribution NODERIVATIVES
cc-by-sa          attribution    (?:creative commons )?attribution SHAREALIKE
cc-by             attribution    (?:creative commons )?attribution [1-4] [05] (?:international|unported|generic)
cc-by-nc-nd       namensnennung  namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?
cc-by-nc-sa       namensnennung  namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc          namensnennung  namensnennung nicht ?kommerziell
cc-by-nd          namensnennung  namensnennung keine ?bearbeitung(?:en)?
cc-by-sa          namensnennung  namensnennung weitergabe unter gleichen bedingungen
cc-by-nc-nd       commerciale    attribution pas d[ ’]utilisation commerciale pas de modifications?
cc-by-nc-sa       commerciale    attribution pas d[ ’]utilisation commerciale partage dans les mêmes conditions
cc-by-nc          commerciale    attribution pas d[ ’]utilisation commerciale
cc-by-nd          attribution    attribution pas de modifications?
cc-by-sa          attribution    attribution partage dans les mêmes conditions
cc-by-nc-nd       atribución,reconocimiento (?:atribución|reconocimiento) no ?comercial sin ?(?:obra ?)?derivadas?
cc-by-nc-sa       atribución,reconocimiento (?:atribución|reconocimiento) no ?comercial compartir ?igual
cc-by-nc          atribución,reconocimiento (?:atribución|reconocimiento) no ?comercial
cc-by-nd          atribución,reconocimiento (?:atribución|reconocimiento) sin ?(?:obra ?)?derivadas?
cc-by-sa          atribución,reconocimiento (?:atribución|reconocimiento) compartir ?igual
cc-0              cc0            (?:creative commons )?cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc-0              cc,commons     (?:creative commons|cc) zero
mit-0             attribution    mit no attribution(?: LICENSE)?
mit-0             license,licence mit 0 LICENSE|LICENSE (?:identifier )?mit 0
mpl-2.0           mozilla,mpl    (?:mozilla public LICENSE|mpl) VERSION2(?: 0)?
mpl-1.1           mozilla,mpl    (?:mozilla public LICENSE|mpl) VERSION1 1
mpl-1.0           mozilla,mpl    (?:mozilla public LICENSE|mpl) VERSION1 0
epl-2.0           eclipse,epl    (?:eclipse public LICENSE|epl) VERSION2 0
epl-1.0           eclipse,epl    (?:eclipse public LICENSE|epl) VERSION1 0
eupl-1.2          eupl           eupl VERSION1 2
eupl-1.2          license,licence european union public LICENSE VERSION1 2
eupl-1.1          eupl           eupl VERSION1 1
cddl-1.1          cddl           (?:common development and distribution LICENSE )?cddl VERSION1 1
cddl-1.0          cddl           (?:common development and distribution LICENSE )?cddl VERSION1 0
cecill-2.1        cecill         cecill (?:free software LICENSE agreement |LICENSE )?VERSION2 1
cecill-b          cecill         cecill b
cecill-c          cecill         cecill c
artistic-2.0      artistic       artistic (?:LICENSE VERSION2(?: 0)?|2 0)
artistic-1.0      artistic       artistic (?:LICENSE VERSION1(?: 0)?|1 0)
afl-3.0           afl,license    (?:academic free license|afl) VERSION3 0
afl-2.1           afl,license    (?:academic free license|afl) VERSION2 1
osl-3.0           osl,license    (?:open software license|osl) VERSION3 0
osl-2.1           osl,license    (?:open software license|osl) VERSION2 1
ecl-2.0           ecl,license    (?:educational community license|ecl) VERSION2 0
ofl-1.1           ofl,font       (?:sil )?(?:open font LICENSE|ofl) VERSION1 1
lppl-1.3          lppl,latex     (?:latex project public LICENSE|lppl) (?:either )?VERSION1 3[abc]?
boost-1.0         boost,bsl      (?:boost software LICENSE|bsl) VERSION1 0
busl-1.1          busl,license   (?:business source license|busl) VERSION1 1
sspl-1.0          sspl,license   (?:server side public license|sspl) VERSION1(?: 0)?
elastic-2.0       elastic,elv2   elastic LICENSE VERSION2(?: 0)?|elv2
apsl-2.0          apsl,apple     (?:apple public source LICENSE|apsl) VERSION2 0
cpl-1.0           cpl,license    (?:common public license|cpl) VERSION1 0
cpal-1.0          cpal,attribution (?:common public attribution LICENSE|cpal) VERSION1 0
upl-1.0           upl,permissive (?:universal permissive LICENSE|upl) VERSION1 0
zpl-2.1           zpl,zope       (?:zope public LICENSE(?: zpl)?|zpl) VERSION2 1
php-3.01          php            php LICENSE VERSION3 01
python-2.0        psf,python     (?:python software foundation|psf) LICENSE VERSION2(?: 0)?
mulanpsl-2.0      mulan,mulanpsl (?:mulan permissive software LICENSE|mulan ?psl) VERSION2(?: 0)?
blueoak-1.0.0     oak,blueoak    (?:blue oak model LICENSE|blueoak) VERSION1 0 0
odbl-1.0          odbl,database  (?:open database LICENSE(?: odbl)?|odbl) VERSION1 0
cdla-permissive   permissive     (?:community data LICENSE agreement|cdla) permissive
cdla-sharing      cdla,license   (?:community data license agreement|cdla) sharing
ogl-uk            licence,ogl    (?:open government licence|ogl uk) VERSION[1-3](?: 0)?
ogl-canada        licence,ogl    (?:open government licence|ogl) canada
dl-de-by-2.0      datenlizenz    datenlizenz deutschland namensnennung VERSION2 0
dl-de-zero-2.0    datenlizenz    datenlizenz deutschland zero VERSION2 0
etalab-2.0        etalab,licence (?:licence ouverte|etalab) VERSION2 0
polyform-noncommercial polyform  polyform NONCOMMERCIAL(?: LICENSE)?
polyform-small-business polyform polyform small business(?: LICENSE)?
polyform-shield   polyform       polyform shield(?: LICENSE)?
"""

# Unversioned license names and explicit usage restrictions.
_NAMES = """
agpl              affero         (?:gnu )?affero (?:general public LICENSE|gpl)
lgpl              lesser         (?:gnu )?lesser (?:general public LICENSE|gpl)
lgpl              gnu            gnu library general public LICENSE
gpl               gnu            gnu (?:general public LICENSE|public LICENSE|gpl)
gpl               gpl            GRANTED gpl|gpl (?:LICENSE|LICENSED)
gpl               gnu            licence publique générale gnu|licencia pública general (?:de )?gnu
gfdl              gnu            gnu (?:free documentation LICENSE|fdl)
apache            apache         apache (?:software )?LICENSE
mit               license,licence (?:mit|expat)(?: x11| style)? LICENSE
mit               license,licence LICENSE (?:identifier )?mit
mit               licensed,licenced mit LICENSED|LICENSED under(?: the)? mit
mit               lizenz,licencia mit lizenz(?= (?:veröffentlicht|lizenziert))|licencia mit
bsd               bsd            bsd(?: style| like)? (?:LICENSE|LICENSED)
isc               isc            isc LICENSE|LICENSE (?:identifier )?isc
mpl               mozilla        mozilla public LICENSE
epl               eclipse        eclipse public LICENSE
edl               eclipse        eclipse distribution LICENSE
eupl              license,licence european union public LICENSE
cddl              license,licence common development and distribution LICENSE
cecill            cecill         cecill LICENSE|LICENSE cecill
artistic          artistic       (?:perl |clarified |under the )artistic LICENSE
afl               license,licence academic free LICENSE
osl               license,licence open software LICENSE
ofl               font           (?:sil )?open font LICENSE
ufl               ubuntu         ubuntu font LICENSE
lppl              latex          latex project public LICENSE
boost-1.0         boost          boost software LICENSE
busl              license,licence business source LICENSE
sspl              license,licence server side public LICENSE
fsl               license,licence functional source LICENSE
elastic           elastic        elastic LICENSE
commons-clause    commons        commons clause(?: LICENSE condition| restriction)
ms-pl             microsoft      microsoft public LICENSE
ms-rl             microsoft      microsoft reciprocal LICENSE
ncsa              ncsa           (?:university of illinois )?ncsa open source LICENSE
npl               netscape       netscape public LICENSE
ipl               ibm            ibm public LICENSE
qpl               license,licence q public LICENSE
rpl               reciprocal     reciprocal public LICENSE
nasa              nasa           nasa open source agreement
openldap          openldap       openldap public LICENSE
openssl           openssl        openssl LICENSE
postgresql        postgresql     postgresql LICENSE
python            python,psf     (?:python software foundation|psf) LICENSE
php               php            php LICENSE
ruby              ruby           ruby LICENSE|same terms as ruby(?: itself)?
perl              perl           same terms as (?:the )?perl(?: 5)?(?: programming language system)? itself
vim               vim            vim LICENSE
sleepycat         sleepycat      sleepycat (?:public )?LICENSE
w3c               w3c            w3c (?:software and document|software notice and|software|document) LICENSE
x11               x11            x11 LICENSE
zlib              zlib           zlib(?: libpng)? LICENSE|LICENSE (?:identifier )?zlib
libpng            libpng         libpng LICENSE
unicode           unicode        unicode (?:inc )?LICENSE(?: agreement)?
unlicense         unlicense      the unlicense|unlicense org|LICENSE (?:identifier )?unlicense
beerware          beerware,ware  beer ?ware LICENSE
hippocratic       hippocratic    hippocratic LICENSE
cern-ohl          cern           cern (?:open hardware LICENSE|ohl)
fal               license,licence free art LICENSE|licence art libre
opl               license,licence open publication LICENSE
odbl              database       open database LICENSE
odc-by            commons,odc    open data commons attribution LICENSE|odc by
pddl              dedication     public domain dedication (?:and )?LICENSE
ogl               licence        open government licence
openrail          rail,openrail  (?:creativeml |bigscience |bigcode )?open ?rail (?:m|LICENSE)
cc-by             attribution    creative commons attribution
cc-by             commons        creative commons (?:namensnennung|atribución|reconocimiento|attribuzione)
public-domain     domain         (?:released|dedicated|placed|put) (?:in|into|to) the public domain
public-domain     domain         this (?:work|file|image|code|software|text|book) is in the public domain
public-domain     domain         public domain mark
public-domain     gemeinfrei     (?:dieses werk|dieser text|diese datei) ist gemeinfrei
proprietary       proprietary    proprietary and confidential|confidential and proprietary
proprietary       eula,license,licence end user LICENSE agreement|(?:this|the) eula
no-copying        reproduced     no part of this [^ ]+ may be (?:used or |copied or )?reproduced
no-copying        unauthorized,unauthorised unauthori[sz]ed (?:copying|reproduction)(?: [^ ]+){0,8}? prohibited
no-copying        permission     may not be (?:copied|reproduced|redistributed)(?: [^ ]+){0,12}? permission
no-copying        redistributed  may not be published broadcast rewritten or redistributed
no-copying        nachdruck      nachdruck(?: auch auszugsweise)? (?:verboten|nur mit(?: [^ ]+){0,2}? genehmigung)
no-copying        interdite      reproduction(?: même partielle)?(?: est)?(?: strictement)? interdite
no-copying        prohibida      prohibida (?:su|la) reproducción(?: total o parcial)?
no-training       training,train may not be used (?:to train|for training|for the training of) (?:ai|machine learning)
no-training       mining         including (?:those |rights )?for text and data mining
noncommercial     commercial,noncommercial for (?:personal (?:and |or )?)?NONCOMMERCIAL (?:use|purposes) only
noncommercial     commercial     (?:not for|may not be used for(?: any)?) commercial (?:use|purposes?)
research-only     purposes       for (?:academic |scientific )?research purposes only
reserved          vorbehalten    alle rechte vorbehalten
reserved          réservés       tous (?:les )?droits (?:sont )?réservés
reserved          reservados     todos los derechos (?:están )?reservados|reservados todos los derechos
reserved          reservados     todos os direitos reservados
reserved          riservati      tutti i diritti (?:sono )?riservati
reserved          voorbehouden   alle rechten voorbehouden
reserved          zastrzeżone    wszelkie prawa zastrzeżone
reserved          защищены       [Вв]се права защищены
"""

# The three most common phrases. Reports count every occurrence, even inside a longer match.
_BASE_PHRASES = """
cc-by             cc             cc by
gpl               license        general public license
reserved          reserved       all rights reserved
"""

# Bare mentions, which may only discuss a license rather than declare one.
_MENTIONS = """
agpl              agpl           agpl
lgpl              lgpl           lgpl
gpl               gpl            gpl
gfdl              gfdl           gfdl
eupl              eupl           eupl
cddl              cddl           cddl
odbl              odbl           odbl
sspl              sspl           sspl
wtfpl             wtfpl          wtfpl
cc                commons        creative commons(?: LICENSE)?
cc                reserved       some rights reserved
"""


def parse_signatures(table: str, confidence: float) -> list[Signature]:
    """Parse a table in this module's format into one signature per line, expanding shorthands in the patterns."""
    shorthand_re = re.compile("|".join(sorted(_SHORTHANDS, key=len, reverse=True)))
    rows = (line.split(maxsplit=2) for line in table.strip().splitlines())
    return [
        Signature(
            label,
            tuple(keywords.split(",")),
            shorthand_re.sub(lambda m: _SHORTHANDS[m[0]], pattern),
            confidence,
        )
        for label, keywords, pattern in rows
    ]


BASE_SIGNATURES = parse_signatures(_BASE_PHRASES, 0.8)
SIGNATURES = (
    *parse_signatures(_VERSIONED_NAMES, 0.95),
    *parse_signatures(_LICENSE_PHRASES, 0.99),
    *parse_signatures(_NAMES, 0.85),
    *BASE_SIGNATURES,
    *parse_signatures(_MENTIONS, 0.5),
)
