"""Pattern-matching rules for license detection."""

from __future__ import annotations

from typing import NamedTuple

# The priority and confidence of each kind of evidence.
EVIDENCE = {
    "hint": (1, 0.3),
    "name": (2, 0.6),
    "version": (3, 0.8),
    "wording": (4, 0.9),
    "link": (5, 0.95),
    "tag": (6, 1.0),
    "denial": (7, 0.0),
}


class Rule(NamedTuple):
    """A Java regex matched against whole lowercase words separated by single spaces.

    Every match must contain one of the ``keywords``. A rule without a ``label`` reports nothing
    and only suppresses overlapping matches.
    """

    label: str | None
    priority: int
    confidence: float
    keywords: tuple[str, ...]
    pattern: str


def parse_rules(table: str) -> tuple[Rule, ...]:
    """Parse one rule per line: label (``-`` for none), evidence kind, keywords and pattern."""
    rows = (line.split(None, 3) for line in table.splitlines() if line.strip())
    return tuple(
        Rule(
            None if label == "-" else label,
            *EVIDENCE[kind],
            tuple(keywords.split(",")),
            pattern,
        )
        for label, kind, keywords, pattern in rows
    )


# Unversioned names of the four most common license families.
FAMILY_NAMES = parse_rules("""
gpl     name  gnu      gnu general public license
apache  name  apache   apache license
cc-by   name  cc       cc by
mit     name  license  mit license
""")

_GNU = parse_rules("""
gpl        hint     gpl             gpl
gpl        name     gpl             gnu gpl|gpl licen[cs]ed?
gpl        name     general         (gnu )?general public licen[cs]e
gpl        name     gnu             gnu public licen[cs]e
gpl        name     publique        licence publique générale gnu
gpl        name     licencia        licencia pública general (de )?gnu
gpl        name     licença         licença pública geral gnu
gpl        link     gnu             gnu org copyleft gpl
gpl-1.0    version  general         general public licen[cs]e (version |v ?)1( 0)?
gpl-1.0    version  gpl,gplv1       gplv1|gpl (version 1|v1|1 0)
gpl-1.0    tag      spdx            spdx license identifier gpl 1 0
gpl-2.0    version  general         general public licen[cs]e (version |v ?)2( 0)?
gpl-2.0    version  gpl,gplv2,gpl2  gplv?2|gpl (version |v)?2( 0)?
gpl-2.0    wording  gnu             gnu general public license as published( [a-z]+){5,6} version 2
gpl-2.0    link     gnu             gnu org licenses (old licenses )?gpl 2 0
gpl-2.0    link     opensource      opensource org licenses? gpl 2 0
gpl-2.0    tag      spdx            spdx license identifier gpl 2 0
gpl-3.0    version  general         general public licen[cs]e (version |v ?)3( 0)?
gpl-3.0    version  gpl,gplv3,gpl3  gplv?3|gpl (version |v)?3( 0)?
gpl-3.0    wording  gnu             gnu general public license as published( [a-z]+){5,6} version 3
gpl-3.0    wording  copyleft        gnu general public license is a free copyleft license
gpl-3.0    link     gnu             gnu org licenses gpl 3 0
gpl-3.0    link     opensource      opensource org licenses? gpl 3 0
gpl-3.0    tag      spdx            spdx license identifier gpl 3 0
lgpl       hint     lgpl            lgpl
lgpl       name     lgpl            gnu lgpl|lgpl licen[cs]ed?
lgpl       version  lesser,library  (gnu )?(lesser|library) (general public licen[cs]e|gpl)
lgpl       version  lesser          lesser gnu (general )?public licen[cs]e
lgpl-2.0   version  library         (gnu )?library general public licen[cs]e (version |v ?)2( 0)?
lgpl-2.0   version  lgpl            lgpl (version |v)?2 0
lgpl-2.0   tag      spdx            spdx license identifier lgpl 2 0
lgpl-2.1   version  lesser          (gnu )?lesser general public licen[cs]e (version |v ?)2( 1)?
lgpl-2.1   version  lgpl,lgplv2     lgplv2 1|lgpl (version |v)?2 1
lgpl-2.1   wording  lesser          lesser general public license as( [a-z]+){6,7} version 2 1
lgpl-2.1   link     gnu             gnu org licenses (old licenses )?lgpl 2 1
lgpl-2.1   tag      spdx            spdx license identifier lgpl 2 1
lgpl-3.0   version  lesser          (gnu )?lesser general public licen[cs]e (version |v ?)3( 0)?
lgpl-3.0   version  lgpl,lgplv3     lgplv3|lgpl (version |v)?3( 0)?
lgpl-3.0   wording  lesser          lesser general public license as( [a-z]+){6,7} version 3
lgpl-3.0   link     gnu             gnu org licenses lgpl 3 0
lgpl-3.0   tag      spdx            spdx license identifier lgpl 3 0
agpl       hint     agpl            agpl
agpl       name     agpl            gnu agpl|agpl licen[cs]ed?
agpl       version  affero          (gnu )?affero (gnu )?(general public licen[cs]e|gpl)
agpl-3.0   version  affero          (gnu )?affero (general public license|gpl) (version |v)3( 0)?
agpl-3.0   version  agpl,agplv3     agplv3|agpl (version |v)?3( 0)?
agpl-3.0   wording  affero          affero general public license as( [a-z]+){6,7} version 3
agpl-3.0   link     gnu             gnu org licenses agpl( 3 0)?
agpl-3.0   tag      spdx            spdx license identifier agpl 3 0
gfdl       hint     gfdl            gfdl
gfdl       name     gnu             gnu (free documentation licen[cs]e|fdl)
gfdl       name     dokumentation   gnu lizenz für freie dokumentation
gfdl       wording  invariant       with no invariant sections no front cover texts
gfdl       link     gnu             gnu org (licenses|copyleft) fdl
gfdl-1.2   version  documentation   free documentation licen[cs]e (version |v ?)?1 2
gfdl-1.3   version  documentation   free documentation licen[cs]e (version |v ?)?1 3
gfdl-1.3   tag      spdx            spdx license identifier gfdl 1 3
""")

_PERMISSIVE = parse_rules("""
apache        name     apache           apache (software )?licen[cs]ed?
apache        wording  asf              licensed to the apache software foundation asf under one
apache-1.1    version  apache           apache (software )?licen[cs]e (version |v ?)?1 1
apache-1.1    tag      spdx             spdx license identifier apache 1 1
apache-2.0    version  apache           apache (software )?licen[cs]e (version |v ?)?2( 0)?
apache-2.0    version  apache           apache v?2( 0)? licen[cs]ed?
apache-2.0    version  apache           (licen[cs]e|licencia|lizenz|under( the)?) apache v?2 0
apache-2.0    link     apache           apache org licenses license 2 0
apache-2.0    link     opensource       opensource org licenses? apache 2 0
apache-2.0    tag      spdx             spdx license identifier apache 2 0
mit           name     licence          mit licence|licence mit
mit           name     licensed         mit licensed|licensed under (the )?mit
mit           name     license          license mit|mit (style|x11|expat) license
mit           name     licencia         licencia mit
mit           name     lizenz           unter der mit lizenz
mit           name     expat            expat licen[cs]e
mit           wording  hereby           hereby granted free of charge to any person obtaining a
mit           wording  substantial      included in all copies or substantial portions of the
mit           link     opensource       opensource org licenses? mit
mit           tag      spdx             spdx license identifier mit
mit-0         version  attribution      mit no attribution( licen[cs]e)?
mit-0         tag      spdx             spdx license identifier mit 0
x11           name     x11              x11 licen[cs]e
x11           wording  consortium       name of the x consortium shall not be used in advertising
bsd           name     bsd              bsd (style |like )?licen[cs]ed?
bsd           name     bsd              (licen[cs]e|licencia) bsd
bsd           wording  redistribution   redistribution and use in source and binary forms
bsd           wording  redistributions  redistributions of source code must retain the above
0bsd          version  0bsd,bsd         0bsd|zero clause bsd|bsd zero clause
0bsd          tag      spdx             spdx license identifier 0bsd
bsd-2-clause  version  bsd              bsd (2|two) clause|(2|two) clause bsd
bsd-2-clause  version  bsd,freebsd      (simplified bsd|freebsd) licen[cs]e
bsd-2-clause  link     opensource       opensource org licenses? bsd 2 clause
bsd-2-clause  tag      spdx             spdx license identifier bsd 2 clause
bsd-3-clause  version  bsd              bsd (3|three) clause|(3|three) clause bsd
bsd-3-clause  version  bsd              (new|modified|revised) bsd licen[cs]e
bsd-3-clause  wording  endorse          names of its contributors may be used to endorse or promote
bsd-3-clause  link     opensource       opensource org licenses? bsd 3 clause
bsd-3-clause  tag      spdx             spdx license identifier bsd 3 clause
bsd-4-clause  version  bsd              bsd (4|four) clause|(4|four) clause bsd|original bsd license
bsd-4-clause  wording  advertising      all advertising materials mentioning features or use of
bsd-4-clause  tag      spdx             spdx license identifier bsd 4 clause
isc           name     isc              isc licen[cs]ed?|licen[cs]e isc
isc           wording  fee              this software for any purpose with or without fee is hereby
isc           link     opensource       opensource org licenses? isc
isc           tag      spdx             spdx license identifier isc
zlib          name     zlib             zlib (libpng )?licen[cs]e
zlib          wording  misrepresented   the origin of this software must not be misrepresented
zlib          tag      spdx             spdx license identifier zlib
bsl-1.0       name     boost            boost software licen[cs]e
bsl-1.0       wording  hereby           hereby granted free of charge to any person or organization
bsl-1.0       link     boost            boost org license 1 0
bsl-1.0       tag      spdx             spdx license identifier bsl 1 0
psf           name     python           python software foundation licen[cs]e
psf           name     psf              psf licen[cs]e( agreement)?
psf           tag      spdx             spdx license identifier (psf|python) 2 0
postgresql    name     postgresql       postgresql licen[cs]e
postgresql    tag      spdx             spdx license identifier postgresql
php           name     php              php licen[cs]e
php           link     php              php net license 3 01?
ruby          name     ruby             ruby (s )?licen[cs]e
openssl       name     openssl          openssl licen[cs]e
openssl       wording  openssl          includes software developed by the openssl project
ncsa          name     ncsa             ncsa (open source )?licen[cs]e
ncsa          tag      spdx             spdx license identifier ncsa
afl           name     academic         academic free licen[cs]e
afl           tag      spdx             spdx license identifier afl [123] [012]
artistic      name     artistic         (perl|under the) artistic license
artistic      wording  perl             under the same terms as perl itself
artistic-2.0  version  artistic         artistic licen[cs]e (version |v ?)?2( 0)?
artistic-2.0  tag      spdx             spdx license identifier artistic 2 0
upl-1.0       name     permissive       universal permissive licen[cs]e
ecl-2.0       name     educational      educational community licen[cs]e
blueoak-1.0   name     oak              blue oak model licen[cs]e
mulanpsl      name     mulan            mulan (psl|permissive software licen[cs]e)
unicode       name     unicode          unicode (inc )?licen[cs]e( agreement| v3)?
w3c           name     w3c              w3c (software|document) (notice and |and document )?license
ms-pl         name     microsoft        microsoft public licen[cs]e
ms-pl         tag      spdx             spdx license identifier ms pl
beerware      name     beer,beerware    beer ?ware licen[cs]e
beerware      wording  beer             you can buy me a beer in return
wtfpl         name     wtfpl            wtfpl
wtfpl         wording  license          do what the [a-z]+ you want to public license
json          wording  evil             the software shall be used for good not evil
""")

_COPYLEFT = parse_rules("""
mpl        name     mozilla       mozilla public licen[cs]e
mpl        name     mpl           mpl licen[cs]ed?
mpl-1.1    version  mozilla,mpl   (mozilla public licen[cs]e|mpl) (version |v ?)?1 1
mpl-1.1    tag      spdx          spdx license identifier mpl 1 1
mpl-2.0    version  mozilla,mpl   (mozilla public licen[cs]e|mpl) (version |v ?)?2( 0)?
mpl-2.0    wording  mpl           if a copy of the mpl was not distributed with this file
mpl-2.0    link     mozilla       mozilla org (en us )?mpl 2 0
mpl-2.0    tag      spdx          spdx license identifier mpl 2 0
epl        name     eclipse       eclipse public licen[cs]e
epl-1.0    version  eclipse,epl   (eclipse public licen[cs]e|epl) (version |v ?)?1 0
epl-1.0    link     eclipse       eclipse org legal epl v10
epl-1.0    tag      spdx          spdx license identifier epl 1 0
epl-2.0    version  eclipse,epl   (eclipse public licen[cs]e|epl) (version |v ?)?2 0
epl-2.0    link     eclipse       eclipse org legal epl (2 0|v20)
epl-2.0    tag      spdx          spdx license identifier epl 2 0
cpl-1.0    name     license       common public license
cddl       hint     cddl          cddl
cddl       name     distribution  common development and distribution licen[cs]e
cddl       tag      spdx          spdx license identifier cddl 1 [01]
eupl       hint     eupl          eupl
eupl       name     union         european union public licen[cs]e
eupl-1.1   version  eupl          eupl (version |v ?)?1 1
eupl-1.2   version  eupl          eupl (version |v ?)?1 2
eupl-1.2   tag      spdx          spdx license identifier eupl 1 2
cecill     name     cecill        cecill( [bc])? licen[cs]e|licence cecill
cecill     link     cecill        cecill info
osl        name     license       open software license
osl        tag      spdx          spdx license identifier osl [123] [01]
ms-rl      name     reciprocal    microsoft reciprocal licen[cs]e
apsl       name     apple         apple public source licen[cs]e
lppl       name     latex         latex project public licen[cs]e
lppl       link     lppl          latex project org lppl
ofl        name     font          (sil )?open font licen[cs]e
ofl        link     sil           scripts sil org ofl
ofl        tag      spdx          spdx license identifier ofl 1 [01]
sleepycat  name     sleepycat     sleepycat (public )?licen[cs]e
""")

_CONTENT = parse_rules("""
cc           hint     commons          creative commons
cc           name     commons          creative commons (licen[cs]e|lizenz)
cc           name     commons          (licence|licencia|licenza|licença) creative commons
cc           hint     reserved         some rights reserved
cc-by        name     commons          creative commons (attribution|namensnennung|atribución)
cc-by        version  cc               cc by [1-4] [05]
cc-by        link     creativecommons  creativecommons org licenses by [1-4] [05]
cc-by        tag      spdx             spdx license identifier cc by [1-4] [05]
cc-by-sa     version  cc               cc by sa
cc-by-sa     version  attribution      attribution share ?alike
cc-by-sa     version  namensnennung    namensnennung weitergabe unter gleichen bedingungen
cc-by-sa     version  attribution      attribution partage dans les mêmes conditions
cc-by-sa     version  atribución       atribución compartir ?igual
cc-by-sa     link     creativecommons  creativecommons org licenses by sa
cc-by-sa     tag      spdx             spdx license identifier cc by sa
cc-by-nd     version  cc               cc by nd
cc-by-nd     version  attribution      attribution no ?deriv(s|atives|ative works)
cc-by-nd     version  namensnennung    namensnennung keine bearbeitung(en)?
cc-by-nd     link     creativecommons  creativecommons org licenses by nd
cc-by-nc     version  cc               cc by nc
cc-by-nc     version  attribution      attribution non ?commercial
cc-by-nc     version  namensnennung    namensnennung nicht ?kommerziell
cc-by-nc     version  attribution      attribution pas d utilisation commerciale
cc-by-nc     version  atribución       atribución no ?comercial
cc-by-nc     link     creativecommons  creativecommons org licenses by nc
cc-by-nc-sa  version  cc               cc by nc sa
cc-by-nc-sa  version  attribution      attribution non ?commercial share ?alike
cc-by-nc-sa  version  atribución       atribución no ?comercial compartir ?igual
cc-by-nc-sa  link     creativecommons  creativecommons org licenses by nc sa
cc-by-nc-nd  version  cc               cc by nc nd
cc-by-nc-nd  version  attribution      attribution non ?commercial no ?deriv(s|atives|ative works)
cc-by-nc-nd  version  atribución       atribución no ?comercial sin ?derivadas
cc-by-nc-nd  link     creativecommons  creativecommons org licenses by nc nd
odbl         name     odbl,database    odbl|open database licen[cs]e
odbl         link     opendatacommons  opendatacommons org licenses odbl
odc-by       name     odc,commons      odc by|open data commons attribution licen[cs]e
cdla         name     agreement,cdla   community data license agreement|cdla (permissive|sharing)
ogl          name     licence          open government licence
etalab       name     ouverte          licence ouverte
dl-de        name     datenlizenz      datenlizenz deutschland
free-art     name     license,libre    free art license|licence art libre
""")

_PUBLIC_DOMAIN = parse_rules("""
cc0            name     cc0              cc0
cc0            version  cc0,zero         cc0 1 0( universal)?|(creative commons|cc) zero
cc0            wording  waived           has waived all copyright and related or neighboring rights
cc0            link     creativecommons  creativecommons org publicdomain zero
cc0            tag      spdx             spdx license identifier cc0 1 0
pddl           version  dedication       public domain dedication and licen[cs]e
unlicense      name     unlicense        the unlicense
unlicense      wording  unencumbered     unencumbered software released into the public domain
unlicense      link     unlicense        unlicense org
unlicense      tag      spdx             spdx license identifier unlicense
public-domain  hint     domain           public domain
public-domain  hint     gemeinfrei       gemeinfrei
public-domain  hint     domaine,dominio  domaine public|dominio público
public-domain  name     domain           (released|placed|dedicated) (in|into|to) the public domain
public-domain  name     domain           this (work|file|code|text) is in the public domain
public-domain  name     restrictions     no known copyright restrictions
public-domain  link     creativecommons  creativecommons org publicdomain mark
""")

_RESTRICTED = parse_rules("""
sspl            name     sspl,server   sspl|server side public licen[cs]e
busl-1.1        name     license       business source license
busl-1.1        tag      spdx          spdx license identifier busl 1 1
elastic         name     elastic       elastic licen[cs]e
commons-clause  name     clause        commons clause
polyform        name     polyform      polyform (noncommercial|shield|strict|small business)
openrail        name     openrail      (creativeml |bigscience )?openrail( m)?
non-commercial  name     only          for (personal (and )?)?non ?commercial (use|purposes) only
non-commercial  name     commercial    not for commercial use|commercial use is prohibited
copyright       hint     copyright     copyright (c |© ?)?(19|20)[0-9]{2}
copyright       hint     ©             © (19|20)[0-9]{2}
proprietary     name     reserved      all rights reserved
proprietary     name     vorbehalten   alle rechte vorbehalten
proprietary     name     réservés      tous droits réservés
proprietary     name     reservados    todos (los derechos|os direitos) reservados
proprietary     name     riservati     tutti i diritti (sono )?riservati
proprietary     name     voorbehouden  alle rechten voorbehouden
proprietary     name     confidential  proprietary and confidential|confidential and proprietary
proprietary     name     agreement     end user licen[cs]e agreement
proprietary     wording  reproduced    no part of this [a-z]+ may be reproduced
proprietary     wording  prohibited    unauthori[sz]ed copying( [a-z]+){1,9} prohibited
proprietary     wording  rewritten     may not be published broadcast rewritten or redistributed
""")

_NEGATIONS = parse_rules("""
-  denial  licensed,released  (not|no longer) (licensed|released) under (the |an? )?[a-z0-9]+
-  denial  domain             not (yet )?in the public domain
-  denial  incompatible       incompatible with the (gnu )?(general public license|[al]?gpl(v[23])?)
-  denial  compatible         [al]?gpl(v[23])? compatible
""")

RULES = (
    FAMILY_NAMES
    + _GNU
    + _PERMISSIVE
    + _COPYLEFT
    + _CONTENT
    + _PUBLIC_DOMAIN
    + _RESTRICTED
)
RULES += _NEGATIONS
