"""Hand-written licence detection rules, in order of precedence.

Patterns match whole words in normalized text, which is lowercased with each run of ASCII punctuation and whitespace
collapsed to one space: "GPL-2.0" becomes `gpl 2 0`. Each table line holds a label, comma-separated prefilter keywords
and a pattern. Every match of the pattern must contain one of its keywords. The label `-` marks false positives that
resemble a licence but grant none; these rules only suppress the detections they contain.
"""

import re
from typing import NamedTuple


class LicenseSignature(NamedTuple):
    """A licence detection rule. Matches of a `pinned` rule are reported even if another detection takes precedence."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    confidence: float
    pinned: bool = False


# Normalized text is lowercase, so uppercase names are safe to use as macros for common subpatterns.
_PATTERN_MACROS = {
    "LICENSE": "licen[sc]e",
    "VERSION": "(?:version |ver |v ?)?",
    "GRANTED": "(?:licen[sc]ed|released|distributed|published|provided|available)",
    "NONCOMMERCIAL": "non ?commercial",
    "SHAREALIKE": "share ?alike",
    "NODERIVATIVES": "no ?deriv(?:s|atives|ative works)",
    "LATER": "or (?:at your option )?(?:any )?later(?: version)?",
    "FSF": "as published by the free software foundation",
    "GAP": "(?: [^ ]+){0,12}?",
}

_PINNED_RULES = """
mit              mit              under the mit license
apache-2         apache           apache license version 2
cc-by-nc         nc               cc by nc
"""

_NEGATION_RULES = """
-                mit,bsd,isc      (?:not|never|no longer) GRANTED under (?:the |an? )?(?:mit|bsd|isc)(?: LICENSE)?
-                gpl,lgpl,agpl    (?:not|never|no longer) GRANTED under (?:the )?(?:gnu )?[la]?gpl
-                mit,bsd,apache   (?:in)?compatible with the (?:mit|bsd|apache) LICENSE
-                gpl              (?:in)?compatible with the (?:gnu )?gpl
-                domain           (?:is|are|was|were) not (?:yet )?in the public domain
-                domain           (?:information|facts|knowledge) (?:is |are )?(?:already )?in the public domain
-                artistic         (?:takes?|took|taken|taking|with some|a little|a bit of) artistic LICENSE
"""

_SPDX_RULES = """
mit              spdx             spdx license identifier mit
mit-0            spdx             spdx license identifier mit 0
apache-2         spdx             spdx license identifier apache 2 0
bsd-2-clause     spdx             spdx license identifier bsd 2 clause
bsd-3-clause     spdx             spdx license identifier bsd 3 clause
0bsd             spdx             spdx license identifier 0bsd
isc              spdx             spdx license identifier isc
zlib             spdx             spdx license identifier zlib
unlicense        spdx             spdx license identifier unlicense
boost-1          spdx             spdx license identifier bsl 1 0
gpl-2            spdx             spdx license identifier gpl 2 0(?: only| or later)?
gpl-3            spdx             spdx license identifier gpl 3 0(?: only| or later)?
lgpl-2.1         spdx             spdx license identifier lgpl 2 1(?: only| or later)?
lgpl-3           spdx             spdx license identifier lgpl 3 0(?: only| or later)?
agpl-3           spdx             spdx license identifier agpl 3 0(?: only| or later)?
mpl-2            spdx             spdx license identifier mpl 2 0
artistic-2       spdx             spdx license identifier artistic 2 0
python           spdx             spdx license identifier (?:python|psf) 2 0
postgresql       spdx             spdx license identifier postgresql
ncsa             spdx             spdx license identifier ncsa
mit              opensource       opensource org licenses? mit(?: license)?
bsd-2-clause     opensource       opensource org licenses? bsd 2 clause
bsd-3-clause     opensource       opensource org licenses? bsd 3 clause
isc              opensource       opensource org licenses? isc
apache-2         apache           apache org licenses license 2 0
apache-1.1       apache           apache org licenses license 1 1
gpl-2            gnu              gnu org licenses (?:old licenses )?gpl 2 0
gpl-3            gnu              gnu org licenses gpl 3 0
lgpl-2.1         gnu              gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3           gnu              gnu org licenses lgpl 3 0
agpl-3           gnu              gnu org licenses agpl(?: 3 0)?
gfdl             gnu              gnu org (?:licenses|copyleft) fdl
mpl-2            mozilla          mozilla org (?:en us )?mpl 2 0
epl-1            eclipse          eclipse org legal epl v10
epl-2            eclipse          eclipse org legal epl (?:2 0|v20)
boost-1          boost            boost org license 1 0
unlicense        unlicense        unlicense org
wtfpl            wtfpl            wtfpl net
ofl-1.1          ofl              scripts sil org ofl
odbl             opendatacommons  opendatacommons org licenses odbl
odc-by           opendatacommons  opendatacommons org licenses by
pddl             opendatacommons  opendatacommons org licenses pddl
cc-by            creativecommons  creativecommons org licenses by
cc-by-sa         creativecommons  creativecommons org licenses by sa
cc-by-nd         creativecommons  creativecommons org licenses by nd
cc-by-nc         creativecommons  creativecommons org licenses by nc
cc-by-nc-sa      creativecommons  creativecommons org licenses by nc sa
cc-by-nc-nd      creativecommons  creativecommons org licenses by (?:nc nd|nd nc)
cc0              creativecommons  creativecommons org publicdomain zero
public-domain    creativecommons  creativecommons org (?:publicdomain mark|licenses publicdomain)
"""

_CLAUSE_RULES = """
mit              hereby           permission is hereby granted free of charge to any person obtaining a copy
mit              substantial      this permission notice shall be included in all copies or substantial portions
boost-1          hereby           permission is hereby granted free of charge to any person or organization obtaining
ofl-1.1          font             permission is hereby granted free of charge toGAP a copy of the font software
unicode          unicode          permission is hereby granted free of charge toGAP a copy of the unicode data files
isc              hereby           distribute this software for any purpose with or without fee is hereby granted
hpnd             hereby           and its documentation for any purpose and without fee is hereby granted
bsd              redistribution   redistribution and use in source and binary forms with or without modification
bsd-3-clause     endorse          neither the name ofGAP nor the names of its contributors may be used to endorse
bsd-4-clause     advertising      all advertising materials mentioning features or use of this software must display
zlib             misrepresented   the origin of this software must not be misrepresented
zlib             plainly          altered source versions must be plainly marked as such
apache-2         reproduction     terms and conditions for use reproduction and distribution
apache-2         asf              licensed to the apache software foundation asf under one or more contributor
gpl-3            copyleft         the gnu general public license is a free copyleft license for software
agpl-3           affero           the gnu affero general public license is a free copyleft license for software
mpl-2            mpl              if a copy of the mpl was not distributed with this file
unlicense        unencumbered     free and unencumbered software released into the public domain
cc0              waived           has waived all copyright and related or neighbou?ring rights
json             evil             the software shall be used for good not evil
beerware         beer             you can buy me a beer in return
openssl          openssl          this product includes software developed by the openssl project
php              php              this product includes php software freely available from
gfdl             invariant        with no invariant sections no front cover texts and no back cover texts
fsf-permissive   royalty          are permitted in any medium without royalty provided the copyright notice
postgresql       hereby           for any purpose without fee and without a written agreement is hereby granted
public-domain    disclaims        the authors? disclaims copyright to this source code
artistic-1       perl             under the same terms as perl(?: 5)? itself
ruby             ruby             under the same terms as ruby(?: itself)?
"""

_NAME_RULES = """
agpl-3           affero           (?:gnu )?affero (?:general public LICENSE|gpl) (?:FSF )?(?:either )?VERSION3
lgpl-3           lesser           (?:gnu )?lesser (?:general public LICENSE|gpl) (?:FSF )?(?:either )?VERSION3
lgpl-2.1         lesser           (?:gnu )?lesser (?:general public LICENSE|gpl) (?:FSF )?(?:either )?VERSION2(?: 1)?
lgpl-2           library          (?:gnu )?library general public LICENSE (?:FSF )?(?:either )?VERSION2
gpl-3            general          (?:gnu )?general public LICENSE (?:gpl )?(?:FSF )?(?:either )?VERSION3
gpl-2            general          (?:gnu )?general public LICENSE (?:gpl )?(?:FSF )?(?:either )?VERSION2
gpl-1            general          (?:gnu )?general public LICENSE (?:FSF )?(?:either )?version 1
gpl-3            gnu              version 3 (?:LATER )?of the gnu general public LICENSE
gpl-2            gnu              version 2 (?:LATER )?of the gnu general public LICENSE
lgpl-3           lesser           version 3 (?:LATER )?of the gnu lesser general public LICENSE
lgpl-2.1         lesser           version 2 1 (?:LATER )?of the gnu lesser general public LICENSE
gfdl             gnu              gnu free documentation LICENSE
apache-2         apache           apache (?:software |public )?LICENSE VERSION2(?: 0)?
apache-2         apache           apache VERSION2(?: 0)? LICENSEd?
apache-1.1       apache           apache (?:software )?LICENSE VERSION1 1
mit              mit              GRANTED under (?:the terms of )?(?:the |an? )?mit(?: LICENSE)?
mit              mit,expat        (?:mit|expat|mit x11) (?:style )?LICENSEd?
mit-0            mit              mit no attribution(?: LICENSE)?
bsd-2-clause     bsd              (?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: LICENSE)?
bsd-2-clause     freebsd          freebsd LICENSE
bsd-3-clause     bsd              (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: LICENSE)?
bsd-3-clause     bsd              (?:new|modified|revised) bsd LICENSE
bsd-4-clause     bsd              (?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)(?: LICENSE)?
0bsd             bsd              (?:bsd zero clause|zero clause bsd)(?: LICENSE)?
bsd-clear        bsd              clear bsd LICENSE
isc              isc              isc LICENSEd?
zlib             zlib             zlib (?:libpng )?LICENSE
boost-1          boost            boost software LICENSE
mpl-2            mozilla          mozilla public LICENSE (?:mpl )?VERSION2(?: 0)?
mpl-1.1          mozilla          mozilla public LICENSE (?:mpl )?VERSION1 1
npl              netscape         netscape public LICENSE
epl-2            eclipse          eclipse public LICENSE (?:epl )?VERSION2(?: 0)?
epl-1            eclipse          eclipse public LICENSE (?:epl )?VERSION1(?: 0)?
edl              eclipse          eclipse distribution LICENSE
cpl              common           common public LICENSE
cpal             attribution      common public attribution LICENSE
cddl             distribution     common development and distribution LICENSE
eupl             european         european union public LICENSE
cecill-b         cecill           cecill b
cecill-c         cecill           cecill c
artistic-2       artistic         artistic LICENSE VERSION2(?: 0)?
artistic-1       artistic         perl artistic LICENSE|artistic LICENSE VERSION1(?: 0)?
afl              academic         academic free LICENSE
osl              software         open software LICENSE
ecl              educational      educational community LICENSE
ms-pl            microsoft        microsoft (?:public|permissive) LICENSE
ms-rl            microsoft        microsoft reciprocal LICENSE
apsl             apple            apple public source LICENSE
ipl              ibm              ibm public LICENSE
upl              permissive       universal permissive LICENSE
ncsa             ncsa             ncsa open source LICENSE
python           python           python software foundation LICENSE
php              php              php LICENSE
ruby             ruby             ruby (?:s )?LICENSE
postgresql       postgresql       postgresql LICENSE
openssl          openssl          openssl LICENSE
openldap         openldap         openldap public LICENSE
sleepycat        sleepycat        sleepycat (?:public )?LICENSE
vim              vim              vim LICENSE
w3c              w3c              w3c (?:software|document) (?:and document |notice and )?LICENSE
zpl              zope             zope public LICENSE
lppl             latex            latex project public LICENSE
ofl-1.1          font             (?:sil )?open font LICENSE
ubuntu-font      ubuntu           ubuntu font LICENSE
mulan            mulan            mulan (?:permissive software LICENSE|psl)
blue-oak         oak              blue oak model LICENSE
nasa             nasa             nasa open source agreement
unlicense        unlicense        (?:under|of) the unlicense
beerware         beer,beerware    beer ?ware LICENSE
sspl             server           server side public LICENSE
busl             business         business source LICENSE
elastic          elastic          elastic LICENSE
fsl              functional       functional source LICENSE
commons-clause   commons          commons clause (?:LICENSE )?(?:condition|restriction)
polyform         polyform         polyform (?:noncommercial|shield|strict|perimeter|small business|free trial)
hippocratic      hippocratic      hippocratic LICENSE
openrail         openrail,rail    (?:creativeml|bigscience|bigcode) open ?rail(?: m)?
odbl             database         open database LICENSE
odc-by           commons          open data commons attribution LICENSE
pddl             dedication       public domain dedication (?:and )?LICENSE
cdla-permissive  permissive       community data LICENSE agreement permissive
cdla-sharing     sharing          community data LICENSE agreement sharing
ogl              government       open government LICENSE
etalab           ouverte          licence ouverte (?:open licence|etalab|VERSION2 0)
dl-de            datenlizenz      datenlizenz deutschland
free-art         art              free art LICENSE|licence art libre
opl              publication      open publication LICENSE
cc-by-nc-nd      attribution      (?:creative commons )?attribution NONCOMMERCIAL NODERIVATIVES
cc-by-nc-sa      attribution      (?:creative commons )?attribution NONCOMMERCIAL SHAREALIKE
cc-by-nc         attribution      (?:creative commons )?attribution NONCOMMERCIAL
cc-by-nd         attribution      (?:creative commons )?attribution NODERIVATIVES
cc-by-sa         attribution      (?:creative commons )?attribution SHAREALIKE
cc-by            attribution      creative commons attribution|attribution [1-4] [05] (?:international|unported|generic)
cc0              commons          creative commons (?:zero|cc0|public domain dedication)
cc-by-nc-nd      namensnennung    (?:creative commons )?namensnennung nicht ?kommerziell keine bearbeitung(?:en)?
cc-by-nc-sa      namensnennung    (?:creative commons )?namensnennung nicht ?kommerziell weitergabe unter gleichen
cc-by-nc         namensnennung    (?:creative commons )?namensnennung nicht ?kommerziell
cc-by-sa         namensnennung    (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by            namensnennung    creative commons namensnennung
cc-by-nc         commerciale      (?:creative commons )?attribution pas d[ ’]utilisation commerciale
cc-by-sa         partage          (?:creative commons )?attribution partage dans les mêmes conditions
cc-by-nc         atribución       (?:creative commons )?atribución no ?comercial
cc-by-sa         atribución       (?:creative commons )?atribución compartir ?igual
cc-by            commons          creative commons (?:atribución|reconocimiento|paternité)
gpl              générale         licence publique générale gnu
gpl              licencia         licencia pública general (?:de )?gnu
gfdl             lizenz           gnu lizenz für freie dokumentation
"""

_ABBREVIATION_RULES = """
cc-by-nc-nd      nc               cc by (?:nc nd|nd nc)
cc-by-nc-sa      nc               cc by (?:nc sa|sa nc)
cc-by-nd         cc               cc by nd
cc-by-sa         cc               cc by sa
cc-by            cc               cc by (?:[1-4] [05]|LICENSEd?)
cc0              cc0              cc0(?: 1 0)?(?: universal)?
agpl-3           agpl,agplv3      (?:gnu )?(?:agpl VERSION|agplv)3
lgpl-3           lgpl,lgplv3      (?:gnu )?(?:lgpl VERSION|lgplv)3
lgpl-2.1         lgpl,lgplv2      (?:gnu )?(?:lgpl VERSION|lgplv)2 1
lgpl-2           lgpl,lgplv2      (?:gnu )?(?:lgpl VERSION|lgplv)2
gpl-3            gpl,gplv3,gpl3   (?:gnu )?(?:gpl VERSION|gplv?)3
gpl-2            gpl,gplv2,gpl2   (?:gnu )?(?:gpl VERSION|gplv?)2
gfdl             gfdl,fdl         gfdl|gnu fdl
apache-2         apache           (?:under (?:the )?|LICENSE )apache VERSION2(?: 0)?
mit              mit              LICENSE mit
isc              isc              LICENSE isc
mpl-2            mpl,mplv2        (?:mpl VERSION2 0|mplv2)
mpl-1.1          mpl              mpl VERSION1 1
epl-2            epl              epl VERSION2 0
epl-1            epl              epl VERSION1 0
cddl             cddl             cddl (?:VERSION1 [01]|LICENSE|header start)
eupl             eupl             eupl VERSION1 [012]|under the eupl
cecill           cecill           cecill (?:VERSION2|LICENSE)
ms-pl            pl               ms pl LICENSE|under the ms pl
ofl-1.1          ofl              ofl VERSION1 1|sil ofl
lppl             lppl             lppl VERSION1 3[abc]?
odbl             odbl             odbl
sspl             sspl             sspl VERSION1
busl             busl             busl 1 1
wtfpl            wtfpl            wtfpl
"""

_RIGHTS_RESERVED_RULES = """
all-rights-reserved  reserved     all rights (?:are )?reserved
all-rights-reserved  vorbehalten  alle rechte vorbehalten
all-rights-reserved  droits       tous droits r[ée]serv[ée]s
all-rights-reserved  derechos     todos los derechos reservados|reservados todos los derechos
all-rights-reserved  direitos     todos os direitos reservados
all-rights-reserved  diritti      tutti i diritti (?:sono )?riservati
all-rights-reserved  voorbehouden alle rechten voorbehouden
all-rights-reserved  wszelkie     wszelkie prawa zastrzeżone
no-redistribution    reproduced   no part of this (?:publication|book|work|document|website|site) may be reproduced
no-redistribution    rewritten    may not be published broadcast rewritten or redistributed
no-redistribution    prohibited   unauthori[sz]ed (?:copying|reproduction|distribution)GAP is (?:strictly )?prohibited
no-redistribution    permission   not be (?:copied|reproduced|distributed)GAP withoutGAP written permission
no-redistribution    nachdruck    nachdruck (?:verboten|nur mit genehmigung)
no-redistribution    interdite    reproduction (?:même partielle )?(?:est )?interdite
no-redistribution    prohibida    prohibida (?:su|la) reproducción
proprietary          proprietary  proprietary and confidential|confidential and proprietary
proprietary          agreement    end user LICENSE agreement
non-commercial       only         for (?:personal (?:and )?)?NONCOMMERCIAL (?:use|purposes) only
non-commercial       only         for (?:academic|research|educational) (?:use|purposes) only
no-model-training    train        not be used to train (?:any )?(?:ai|artificial intelligence|machine learning|language)
no-model-training    mining       (?:including|reserves?) (?:those|rights|the right) (?:for|to) text and data mining
"""

_MENTION_RULES = """
agpl             affero           (?:gnu )?affero (?:general public LICENSE|gpl)
agpl             agpl             gnu agpl|GRANTED under (?:the )?agpl
lgpl             lesser,library   (?:gnu )?(?:lesser|library) general public LICENSE
lgpl             lgpl             gnu lgpl|GRANTED under (?:the )?lgpl
gpl              general          (?:gnu )?general public LICENSE
gpl              gpl              gnu gpl|GRANTED under (?:the )?gpl|gpl LICENSEd?
apache           apache           apache (?:software )?LICENSE
bsd              bsd              bsd (?:style |like )?LICENSEd?
mpl              mozilla          mozilla public LICENSE
epl              eclipse          eclipse public LICENSE
artistic         artistic         artistic LICENSE
creative-commons commons          creative commons (?:LICENSE|lizenz)|licen(?:ce|cia) creative commons
public-domain    domain           (?:released|placed|dedicated|put) (?:in|into|to) the public domain
public-domain    domain           in the public domain|public domain mark
public-domain    restrictions     no known copyright restrictions
public-domain    gemeinfrei       (?:ist|sind) gemeinfrei
public-domain    domaine          dans le domaine public
"""


def parse_signatures(
    table: str, confidence: float, pinned: bool = False
) -> list[LicenseSignature]:
    """Parse a rule table into signatures, expanding pattern macros."""
    signatures = []
    for line in table.strip().splitlines():
        label, keywords_csv, pattern = line.split(maxsplit=2)
        pattern = re.sub(
            "|".join(_PATTERN_MACROS), lambda match: _PATTERN_MACROS[match[0]], pattern
        )
        keywords = tuple(keywords_csv.split(","))
        signatures.append(
            LicenseSignature(
                None if label == "-" else label, keywords, pattern, confidence, pinned
            )
        )
    return signatures


SIGNATURES = (
    *parse_signatures(_NEGATION_RULES, 0.0),
    *parse_signatures(_SPDX_RULES, 1.0),
    *parse_signatures(_CLAUSE_RULES, 0.95),
    *parse_signatures(_NAME_RULES, 0.9),
    *parse_signatures(_PINNED_RULES, 0.9, pinned=True),
    *parse_signatures(_ABBREVIATION_RULES, 0.8),
    *parse_signatures(_RIGHTS_RESERVED_RULES, 0.7),
    *parse_signatures(_MENTION_RULES, 0.5),
)
