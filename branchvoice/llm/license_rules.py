"""License detection rules, in priority order.

Patterns match whole words in normalized text: lowercase, separated by single spaces and without
ASCII punctuation, so "GPL-2.0+" becomes "gpl 2 0". Every match contains one of its rule's keywords.
In the tables, `~` stands for "license" in either spelling and `#` for an optional "version" or "v".
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    label: str
    keywords: str
    pattern: str
    score: float


def _parse_rules(score: float, table: str) -> tuple[LicenseRule, ...]:
    """Parse each `label; keywords; pattern` line into a rule with the given score."""
    expanded = table.replace("~", "licen[sc]e").replace("#", "(?:version |ver |v ?)?")
    rows = [line.split(";") for line in expanded.splitlines() if line]
    return tuple(LicenseRule(*map(str.strip, row), score) for row in rows)


# Reports count these three phrases separately, even when their matches are suppressed.
BASE_PHRASE_RULES = _parse_rules(
    0.9,
    """
mit;       mit;     under the mit license
apache-2;  apache;  apache license version 2
cc-by-nc;  cc;      cc by nc
""",
)

# Excerpts from license texts.
_LICENSE_TEXT_RULES = _parse_rules(
    1.0,
    r"""
mit;           hereby;           permission is hereby granted free of charge to any person obtaining a copy of this software
mit;           substantial;      permission notice shall be included in all copies or substantial portions
bsl-1;         organization;     permission is hereby granted free of charge to any person or organization obtaining
ofl-1.1;       font;             any person obtaining a copy of the font software
unicode;       unicode;          any person obtaining a copy of the unicode data files
x11;           consortium;       the name of the x consortium shall not be used in advertising
isc;           hereby;           for any purpose with or without fee is hereby granted provided that the above copyright
0bsd;          hereby;           for any purpose with or without fee is hereby granted
postgresql;    hereby;           without fee and without a written agreement is hereby granted
hpnd;          supporting;       that copyright notice and this permission notice appear in supporting documentation
bsd-4-clause;  advertising;      all advertising materials mentioning features or use of this software
bsd-3-clause;  endorse;          neither the names? of (?:\S+ ){1,14}?may be used to endorse or promote
bsd-3-clause;  endorse;          the name of the author may not be used to endorse or promote
bsd;           redistribution;   redistribution and use in source and binary forms
apache-2;      apache;           apache ~ version 2 0 january 2004
apache-2;      apache;           apache org licenses license 2 0
apache-1.1;    apache;           products derived from this software may not be called apache
zlib;          misrepresented;   the origin of this software must not be misrepresented
unlicense;     unencumbered;     this is free and unencumbered software released into the public domain
wtfpl;         fuck;             do what the fuck you want to(?: public ~)?
beerware;      beer;             you can buy me a beer in return
json;          evil;             the software shall be used for good not evil
openssl;       openssl;          software developed by the openssl project
php-3;         php;              this product includes php software
mpl-2;         mozilla;          source code form is subject to the terms of the mozilla public ~ v 2(?: 0)?
ms-pl;         governs;          this ~ governs use of the accompanying software
artistic;      semblance;        maintains some semblance of artistic control
blessing;      blessing;         in place of a legal notice here is a blessing
fsfap;         royalty;          are permitted in any medium without royalty provided the copyright notice
cc0;           waived;           has waived all copyright and related or neighbou?ring rights
gfdl;          invariant;        with no invariant sections no front cover texts
gutenberg;     ebook;            this ebook is for the use of anyone anywhere
commons-clause; sell;            the ~ does not grant to you the right to sell the software
""",
)

# Versioned or otherwise unambiguous license names.
_LICENSE_NAME_RULES = _parse_rules(
    0.9,
    r"""
agpl-3;        affero;           (?:gnu )?affero (?:general public ~|gpl) #3(?: 0)?
agpl-3;        affero;           (?:gnu )?affero general public ~ as published by (?:\S+ ){4,5}version 3
agpl-3;        agpl agplv3 agpl3; agpl(?:v| #)?3(?: 0)?
agpl-1;        affero;           affero general public ~ #1(?: 0)?
lgpl-3;        lesser;           (?:gnu )?lesser (?:general public ~|gpl) #3(?: 0)?
lgpl-3;        lesser;           (?:gnu )?lesser general public ~ as published by (?:\S+ ){4,5}version 3
lgpl-3;        lgpl lgplv3 lgpl3; lgpl(?:v| #)?3(?: 0)?
lgpl-2.1;      lesser;           (?:gnu )?lesser (?:general public ~|gpl) #2 1
lgpl-2.1;      lesser;           (?:gnu )?lesser general public ~ as published by (?:\S+ ){4,5}version 2 1
lgpl-2.1;      lgpl lgplv2 lgpl2; lgpl(?:v| #)?2 1
lgpl-2;        library;          (?:gnu )?library general public ~ #2(?: 0)?
lgpl-2;        lgpl lgplv2 lgpl2; lgpl(?:v| #)?2(?: 0)?
gpl-3;         general;          (?:gnu )?general public ~ #3(?: 0)?
gpl-3;         published;        (?:gnu )?general public ~ as published by (?:\S+ ){4,5}version 3
gpl-3;         gnu;              version 3 of the gnu general public ~
gpl-3;         gpl gplv3 gpl3;   (?:gnu )?gpl(?:v| #)?3(?: 0)?
gpl-2;         general;          (?:gnu )?general public ~ #2(?: 0)?
gpl-2;         published;        (?:gnu )?general public ~ as published by (?:\S+ ){4,5}version 2
gpl-2;         gnu;              version 2 of the gnu general public ~
gpl-2;         gpl gplv2 gpl2;   (?:gnu )?gpl(?:v| #)?2(?: 0)?
gpl-1;         gnu;              gnu general public ~ #1(?: 0)?
gfdl-1.3;      gnu gfdl;         (?:gnu free documentation ~|gfdl) #1 3
gfdl-1.2;      gnu gfdl;         (?:gnu free documentation ~|gfdl) #1 2
gfdl-1.1;      gnu gfdl;         (?:gnu free documentation ~|gfdl) #1 1
apache-2;      apache;           apache (?:software )?~ #2(?: 0)?
apache-2;      apache;           apache #2 0
apache-1.1;    apache;           apache (?:software )?~ #1 1
mpl-2;         mozilla;          mozilla public ~ #2(?: 0)?
mpl-2;         mpl mplv2 mpl2;   mpl(?:v| #)?2(?: 0)?
mpl-1.1;       mozilla mpl;      (?:mozilla public ~|mpl) #1 1
epl-2;         eclipse epl;      (?:eclipse public ~|epl) #2 0
epl-1;         eclipse epl;      (?:eclipse public ~|epl) #1 0
edl-1;         eclipse;          eclipse distribution ~
eupl-1.2;      european eupl;    (?:european union public ~|eupl) #1 2
eupl-1.1;      european eupl;    (?:european union public ~|eupl) #1 1
cddl-1.1;      distribution cddl; (?:common development and distribution ~|cddl) #1 1
cddl-1;        distribution cddl; (?:common development and distribution ~|cddl) #1 0
cpl-1;         common;           common public ~ #1 0
cpal-1;        attribution;      common public attribution ~
ipl-1;         ibm;              ibm public ~
npl;           netscape;         netscape public ~
spl-1;         sun;              sun public ~
apsl;          apple;            apple public source ~
qpl-1;         q;                q public ~
ms-pl;         microsoft;        microsoft public ~
ms-rl;         microsoft;        microsoft reciprocal ~
osl-3;         software osl;     (?:open software ~|osl) #3 0
afl-3;         academic afl;     (?:academic free ~|afl) #3 0
afl-2.1;       academic afl;     (?:academic free ~|afl) #2 1
ecl-2;         educational;      educational community ~ #2(?: 0)?
artistic-2;    artistic;         artistic (?:~ )?#2 0
artistic-1;    artistic;         artistic (?:~ )?#1 0
perl;          perl;             under the same terms as perl(?: 5)?(?: itself)?
bsd-4-clause;  bsd;              bsd (?:4|four) clause(?: ~)?
bsd-4-clause;  bsd;              (?:(?:4|four) clause|original|old) bsd ~
bsd-3-clause;  bsd;              bsd (?:3|three) clause(?: ~)?
bsd-3-clause;  bsd;              (?:(?:3|three) clause|new|modified|revised) bsd ~
bsd-2-clause;  bsd;              bsd (?:2|two) clause(?: ~)?
bsd-2-clause;  bsd freebsd;      (?:(?:2|two) clause |simplified |free)bsd ~
0bsd;          bsd 0bsd;         0bsd|bsd zero clause(?: ~)?|zero clause bsd(?: ~)?
mit-0;         mit;              mit no attribution(?: ~)?
mit;           expat;            expat ~
mit;           spdx;             spdx license identifier mit(?! 0)
x11;           x11;              (?:mit )?x11 ~
isc;           isc;              isc ~|spdx license identifier isc
ncsa;          ncsa;             ncsa open source ~
zlib;          zlib;             zlib (?:libpng )?~
libpng;        libpng;           libpng ~
bsl-1;         boost;            boost software ~
upl-1;         permissive;       universal permissive ~
psf-2;         python psf;       (?:python software foundation|psf) ~
php-3;         php;              php ~ #3(?: 01?)?
ruby;          ruby;             under the ruby ~
postgresql;    postgresql;       postgresql ~
openldap;      openldap;         openldap public ~
openssl;       openssl;          openssl ~
zpl;           zope;             zope public ~
sleepycat;     sleepycat;        sleepycat (?:public )?~
vim;           vim;              vim ~
w3c;           w3c;              w3c (?:software|document) (?:notice and |and document )?~
lppl;          latex;            latex project public ~
ofl-1.1;       font;             (?:sil )?open font ~
ubuntu-font;   ubuntu;           ubuntu font ~
nasa-1.3;      nasa;             nasa open source agreement
cecill-b;      cecill;           cecill b
cecill-c;      cecill;           cecill c
cecill-2;      cecill;           cecill (?:~ )?#2(?: [01])?
mulan-2;       mulan;            mulan (?:psl|permissive software ~) #2
blueoak-1;     oak;              blue oak model ~
cern-ohl;      cern;             cern (?:open hardware ~|ohl)
unlicense;     unlicense;        the unlicense|unlicense org
beerware;      beer beerware;    beer ?ware ~
busl-1.1;      business;         business source ~
sspl-1;        server;           server side public ~
elastic-2;     elastic;          elastic ~ #2(?: 0)?
fsl-1.1;       functional;       functional source ~
confluent;     confluent;        confluent community ~
polyform-nc;   polyform;         polyform non ?commercial
polyform-sb;   polyform;         polyform small business
hippocratic;   hippocratic;      hippocratic ~
commons-clause; clause;          commons clause
openrail;      openrail rail;    open ?rail(?: m)? ~|creativeml open ?rail
odbl-1;        database odbl;    open database ~|odbl
odc-by;        commons odc;      open data commons attribution ~|odc by
pddl-1;        dedication pddl;  public domain dedication and ~|pddl 1 0
cdla-permissive; permissive;     (?:community data ~ agreement|cdla) permissive
cdla-sharing;  sharing;          (?:community data ~ agreement|cdla) sharing
ogl-uk;        government;       open government ~ #[123] 0
ogl-canada;    canada;           open government ~ canada
etalab;        ouverte;          licence ouverte
dl-de;         datenlizenz;      datenlizenz deutschland
free-art;      art;              free art ~|licence art libre
opl-1;         publication;      open publication ~
gutenberg;     gutenberg;        project gutenberg(?: tm)? ~
classpath-exception; classpath;  classpath exception
gcc-exception; gcc;              gcc runtime library exception
llvm-exception; llvm;            llvm exceptions?
""",
)

# Creative Commons abbreviations, full names and URLs, plus German, French and Spanish names.
_CREATIVE_COMMONS_RULES = _parse_rules(
    0.9,
    r"""
cc-by-nc-nd;   cc;               cc by nc nd
cc-by-nc-nd;   attribution;      (?:creative commons )?attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by-nc-nd;   creativecommons;  creativecommons org licenses by nc nd
cc-by-nc-nd;   namensnennung;    (?:creative commons )?namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?
cc-by-nc-nd;   commerciale;      (?:creative commons )?attribution pas d(?: |’)utilisation commerciale pas de modification
cc-by-nc-nd;   atribución reconocimiento; (?:creative commons )?(?:atribución|reconocimiento) no ?comercial sin ?(?:obra ?derivada|derivadas)
cc-by-nc-sa;   cc;               cc by nc sa
cc-by-nc-sa;   attribution;      (?:creative commons )?attribution non ?commercial share ?alike
cc-by-nc-sa;   creativecommons;  creativecommons org licenses by nc sa
cc-by-nc-sa;   namensnennung;    (?:creative commons )?namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc-sa;   commerciale;      (?:creative commons )?attribution pas d(?: |’)utilisation commerciale partage dans les mêmes conditions
cc-by-nc-sa;   atribución reconocimiento; (?:creative commons )?(?:atribución|reconocimiento) no ?comercial compartir ?igual
cc-by-nc;      attribution;      (?:creative commons )?attribution non ?commercial
cc-by-nc;      creativecommons;  creativecommons org licenses by nc
cc-by-nc;      namensnennung;    (?:creative commons )?namensnennung nicht ?kommerziell
cc-by-nc;      commerciale;      (?:creative commons )?attribution pas d(?: |’)utilisation commerciale
cc-by-nc;      atribución reconocimiento; (?:creative commons )?(?:atribución|reconocimiento) no ?comercial
cc-by-nd;      cc;               cc by nd
cc-by-nd;      attribution;      (?:creative commons )?attribution no ?deriv(?:s|atives|ative works)
cc-by-nd;      creativecommons;  creativecommons org licenses by nd
cc-by-nd;      namensnennung;    (?:creative commons )?namensnennung keine ?bearbeitung(?:en)?
cc-by-nd;      modification;     (?:creative commons )?attribution pas de modification
cc-by-sa;      cc;               cc by sa
cc-by-sa;      attribution;      (?:creative commons )?attribution share ?alike
cc-by-sa;      creativecommons;  creativecommons org licenses by sa
cc-by-sa;      namensnennung;    (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-sa;      partage;          (?:creative commons )?attribution partage dans les mêmes conditions
cc-by-sa;      atribución reconocimiento; (?:creative commons )?(?:atribución|reconocimiento) compartir ?igual
cc-by;         cc;               cc by [1-4] [05]|under (?:a |the )?cc by(?! nc | nd | sa )
cc-by;         creative;         creative commons (?:attribution|namensnennung|atribución|reconocimiento|paternité)
cc-by;         creativecommons;  creativecommons org licenses by
cc0;           cc0;              cc0(?: 1 0)?(?: universal)?
cc0;           zero;             (?:creative commons|cc) zero
cc0;           creativecommons;  creativecommons org publicdomain zero
cc-pdm;        creativecommons;  creativecommons org publicdomain mark
cc-pdm;        domain;           public domain mark
""",
)

# License families with no specific version or variant.
_LICENSE_FAMILY_RULES = _parse_rules(
    0.7,
    r"""
agpl;          affero;           (?:gnu )?affero general public ~
lgpl;          lesser library;   (?:gnu )?(?:lesser|library) general public ~
lgpl;          lgpl;             gnu lgpl|lgpl ~d?
gpl;           gnu;              gnu (?:general )?public ~
gpl;           gpl;              gnu gpl|gpl ~d?
gpl;           gnu;              licence publique générale gnu
gpl;           gnu;              licencia pública general (?:de )?gnu
gfdl;          gnu;              gnu free documentation ~
apache;        apache;           apache (?:software )?~
mpl;           mozilla;          mozilla public ~
epl;           eclipse;          eclipse public ~
eupl;          european;         european union public ~
cddl;          distribution;     common development and distribution ~
artistic;      artistic;         under the (?:terms of the )?(?:perl )?artistic ~
bsd;           bsd;              bsd (?:style |like )?~d?
mit;           mit;              mit (?:style )?~d?
mit;           opensource;       opensource org licenses? mit
mit;           mit;              unter der mit lizenz|sous (?:la )?licence mit|bajo (?:la )?licencia mit
cecill;        cecill;           licence cecill|cecill ~
cc;            creative;         creative commons (?:~|lizenz)|licen(?:ce|cia) creative commons
public-domain; domain;           (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain; domain;           this (?:work|file|code|text) is in the public domain
""",
)

# Notices that reserve rights instead of granting them.
_RIGHTS_RESERVATION_RULES = _parse_rules(
    0.5,
    r"""
no-ai-training;      train training;  (?:may|must|shall) not be used (?:to train|for training)(?: \S+){0,3}? (?:ai|artificial intelligence|machine learning|language models?)
no-data-mining;      mining;          (?:rights? for|including for) text and data mining|text and data mining rights (?:are )?reserved
non-commercial;      only;            for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only
non-commercial;      commercial;      not for commercial use|commercial use is (?:strictly )?(?:prohibited|forbidden)
research-only;       research;        for (?:academic )?research (?:use|purposes) only
no-reproduction;     reproduced;      no part of this \S+ may be reproduced
no-reproduction;     unauthorized unauthorised; unauthori[sz]ed (?:copying|reproduction|distribution)(?: \S+){0,8}? is (?:strictly )?prohibited
proprietary;         proprietary;     proprietary and confidential|confidential and proprietary
proprietary;         agreement;       end user ~ agreement
all-rights-reserved; reserved;        all rights reserved
all-rights-reserved; vorbehalten;     alle rechte vorbehalten
all-rights-reserved; droits;          tous droits r(?:é|e)serv(?:é|e)s
all-rights-reserved; reservados;      todos los derechos reservados|todos os direitos reservados
all-rights-reserved; riservati;       tutti i diritti (?:sono )?riservati
""",
)

RULES = (
    BASE_PHRASE_RULES
    + _LICENSE_TEXT_RULES
    + _LICENSE_NAME_RULES
    + _CREATIVE_COMMONS_RULES
    + _LICENSE_FAMILY_RULES
    + _RIGHTS_RESERVATION_RULES
)
