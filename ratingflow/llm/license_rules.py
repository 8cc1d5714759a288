"""Signature rules for license statements: names of licenses, and what their texts say.

A rule is a label, its keywords and a pattern over lower-case words parted by
one blank.  Whatever a pattern matches holds one of the keywords as a whole
word.  In patterns, ``<l>`` stands for license or licence and ``<v>`` for what
may stand between a name and its version, so ``gpl<v>2`` covers GPL 2, GPLv2
and GPL version 2; ``<w>`` is the same with a blank before the version.  Labels
end in the major version where a text states one.
"""

from __future__ import annotations

#: Phrases that always count.
PHRASES = [
    ("mit", "mit", "under the mit license"),
    ("apache-2", "apache", "apache license version 2"),
    ("cc-by-nc", "cc", "cc by nc"),
]

#: Names that mean the license wherever they stand.
NAMES = [
    # GNU licenses
    ("gpl", "gpl", "gpl"),
    ("gpl-1", "gpl gplv1 gpl1", "gpl<v>1(?: 0)?"),
    ("gpl-2", "gpl gplv2 gpl2", "gpl<v>2(?: 0)?(?: only| or later)?"),
    ("gpl-3", "gpl gplv3 gpl3", "gpl<v>3(?: 0)?(?: only| or later)?"),
    ("gpl", "gnu", "gnu general public <l>"),
    ("gpl-1", "gnu", "gnu general public <l><w>1(?: 0)?"),
    ("gpl-2", "gnu", "gnu general public <l><w>2(?: 0)?"),
    ("gpl-3", "gnu", "gnu general public <l><w>3(?: 0)?"),
    ("lgpl", "lgpl", "lgpl"),
    ("lgpl-2", "lgpl lgplv2 lgpl2", "lgpl<v>2(?: [01])?(?: only| or later)?"),
    ("lgpl-3", "lgpl lgplv3 lgpl3", "lgpl<v>3(?: 0)?(?: only| or later)?"),
    ("lgpl", "lesser", "lesser general public <l>"),
    ("lgpl-2", "lesser", "lesser general public <l><w>2(?: 1)?"),
    ("lgpl-3", "lesser", "lesser general public <l><w>3(?: 0)?"),
    ("lgpl-2", "license licence", "library general public <l>"),
    ("agpl", "agpl", "agpl"),
    ("agpl-1", "agpl agplv1 agpl1", "agpl<v>1(?: 0)?"),
    ("agpl-3", "agpl agplv3 agpl3", "agpl<v>3(?: 0)?(?: only| or later)?"),
    ("agpl", "affero", "affero general public <l>"),
    ("agpl-1", "affero", "affero general public <l><w>1(?: 0)?"),
    ("agpl-3", "affero", "affero general public <l><w>3(?: 0)?"),
    ("gfdl", "gfdl", "gfdl"),
    ("gfdl-1", "gfdl", "gfdl<w>1(?: [123])?"),
    ("gfdl", "license licence", "free documentation <l>"),
    ("gfdl-1", "license licence", "free documentation <l><w>1(?: [123])?"),
    # Apache, BSD and MIT
    ("apache", "apache", "apache(?: software)? <l>"),
    ("apache-1", "apache", "apache(?: software)? <l><w>1(?: [01])?"),
    ("apache-2", "apache", "apache(?: software)? <l><w>2(?: 0)?"),
    ("apache-1", "apache", "apache 1 [01]"),
    ("apache-2", "apache apache2", "apache ?2(?: 0)?"),
    ("apache-2", "asl", "asl<w>2 0"),
    ("bsd", "bsd", "bsd(?: style)? <l>"),
    ("bsd", "license licence", "berkeley software distribution <l>"),
    ("0bsd", "0bsd", "0bsd"),
    ("0bsd", "bsd", "(?:zero clause bsd|bsd zero clause)(?: <l>)?"),
    ("bsd-1", "bsd", "(?:1 clause bsd|bsd 1 clause)(?: <l>)?"),
    ("bsd-2", "bsd", "(?:2 clause bsd|bsd 2 clause)(?: <l>)?"),
    ("bsd-2", "bsd", "(?:two clause|simplified|freebsd) bsd(?: <l>)?"),
    ("bsd-2", "freebsd", "freebsd <l>"),
    ("bsd-3", "bsd", "(?:3 clause bsd|bsd 3 clause)(?: clear)?(?: <l>)?"),
    ("bsd-3", "bsd", "(?:three clause|new|revised|modified) bsd(?: <l>)?"),
    ("bsd-4", "bsd", "(?:4 clause bsd|bsd 4 clause)(?: <l>)?"),
    ("bsd-4", "bsd", "(?:four clause|original|old) bsd(?: <l>)?"),
    ("mit-0", "mit", "mit 0"),
    ("mit-0", "mit", "mit no attribution(?: <l>)?"),
    ("mit", "expat", "expat <l>"),
    ("x11", "x11", "(?:mit )?x11 <l>"),
    ("isc", "isc", "isc <l>"),
    ("isc", "license licence", "internet (?:software|systems) consortium <l>"),
    # Creative Commons
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("cc-pdm", "creativecommons", "creativecommons org publicdomain mark"),
    ("cc-by", "cc", "cc by(?: [1-4] [05])?"),
    ("cc-by-sa", "cc", "cc by sa(?: [1-4] [05])?"),
    ("cc-by-nd", "cc", "cc by nd(?: [1-4] [05])?"),
    ("cc-by-nc", "cc", "cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc", "cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc", "cc by nc nd(?: [1-4] [05])?"),
    ("cc-by", "creativecommons", "creativecommons org <l>s by"),
    ("cc-by-sa", "creativecommons", "creativecommons org <l>s by sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org <l>s by nd"),
    ("cc-by-nc", "creativecommons", "creativecommons org <l>s by nc"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org <l>s by nc sa"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org <l>s by nc nd"),
    ("cc-by", "commons", "creative commons attribution"),
    ("cc-by-sa", "commons", "creative commons attribution share ?alike"),
    ("cc-by-nd", "commons", "creative commons attribution no ?deriv(?:ative|ativework)?s"),
    ("cc-by-nc", "commons", "creative commons attribution non ?commercial"),
    ("cc-by-nc-sa", "commons", "creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc-nd", "commons", "creative commons attribution non ?commercial no ?deriv(?:ative|ativework)?s"),
    # Licenses of foundations and communities
    ("mpl", "mozilla", "mozilla public <l>"),
    ("mpl-1", "mozilla", "mozilla public <l><w>1(?: [01])?"),
    ("mpl-2", "mozilla", "mozilla public <l><w>2(?: 0)?"),
    ("mpl-1", "mpl", "mpl<w>1(?: [01])?"),
    ("mpl-2", "mpl mplv2 mpl2", "mpl<v>2(?: 0)?"),
    ("epl", "eclipse", "eclipse public <l>"),
    ("epl-1", "eclipse", "eclipse public <l><w>1(?: 0)?"),
    ("epl-2", "eclipse", "eclipse public <l><w>2(?: 0)?"),
    ("edl-1", "eclipse", "eclipse distribution <l>(?: v)?(?: 1 0)?"),
    ("epl-1", "epl", "epl<w>1 0"),
    ("epl-2", "epl", "epl<w>2 0"),
    ("license licence", "artistic", "artistic <l>"),
    ("artistic-1", "artistic", "artistic(?: <l>)?<w>1 0"),
    ("artistic-2", "artistic", "artistic(?: <l>)?<w>2 0"),
    ("artistic-1", "license licence", "clarified artistic <l>"),
    ("boost-1", "license licence", "boost software <l>"),
    ("boost-1", "bsl", "bsl 1 0"),
    ("psf-2", "license licence", "python software foundation <l>"),
    ("psf-2", "psf", "psf (?:<l>|2 0)(?: 2)?"),
    ("license licence", "python", "python <l>"),
    ("python-2", "license licence", "python 2 0 <l>"),
    ("php", "php", "php <l>"),
    ("php-3", "php", "php(?: <l>)?<w>3 0 ?1?"),
    ("license licence", "ruby", "ruby <l>"),
    ("vim", "vim", "vim <l>"),
    ("perl", "perl", "same terms as perl"),
    ("zpl", "zope", "zope public <l>"),
    ("zpl-1", "zope", "zope public <l><w>1(?: [01])?"),
    ("zpl-2", "zope", "zope public <l><w>2(?: [01])?"),
    ("zpl-2", "zpl", "zpl<w>2 [01]"),
    ("w3c", "w3c", "w3c software(?: notice)?(?: and)?(?: document)? <l>"),
    ("lppl", "latex", "latex project public <l>"),
    ("lppl-1", "latex", "latex project public <l><w>1(?: [0123][abc]?)?"),
    ("lppl-1", "lppl", "lppl<w>1 [0123][abc]?"),
    ("ofl-1", "sil", "sil open font <l>"),
    ("ofl-1", "ofl", "ofl<w>1 [01]"),
    ("openssl", "openssl", "openssl <l>"),
    ("postgresql", "postgresql", "postgresql <l>"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)? <l>"),
    ("curl", "curl", "curl <l>"),
    ("icu", "icu", "icu <l>"),
    ("license licence", "unicode", "unicode(?: data files and software)? <l>"),
    ("hpnd", "hpnd", "hpnd"),
    ("libpng", "libpng", "libpng <l>"),
    ("zlib", "zlib", "zlib(?: libpng)? <l>"),
    ("libtiff", "libtiff", "libtiff <l>"),
    ("ijg", "license licence", "independent jpeg group <l>"),
    ("freetype", "freetype", "freetype(?: project)? <l>"),
    ("beerware", "beerware", "beerware"),
    ("beerware", "license licence", "beer ware <l>"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("unlicense", "unlicense", "unlicense"),
    ("license licence", "json", "json <l>"),
    ("blueoak-1", "license licence", "blue oak model <l>"),
    ("blueoak-1", "blueoak", "blueoak 1 0 0"),
    ("mulanpsl", "mulan", "mulan (?:psl|permissive software <l>)"),
    ("mulanpsl-2", "mulanpsl mulan", "(?:mulanpsl|mulan psl)<w>2(?: 0)?"),
    # Licenses of companies and public bodies
    ("cddl-1", "cddl", "cddl(?: 1 [01])?"),
    ("cddl-1", "license licence", "common development and distribution <l>"),
    ("cpl-1", "common", "common public <l>(?: version 1 0)?"),
    ("cpal-1", "cpal", "cpal(?: 1 0)?"),
    ("cpal-1", "license licence", "common public attribution <l>"),
    ("ipl-1", "ibm", "ibm public <l>"),
    ("apsl", "license licence", "apple public source <l>"),
    ("apsl-1", "apsl", "apsl 1 [012]"),
    ("apsl-2", "apsl", "apsl 2 0"),
    ("ms-pl", "microsoft", "microsoft public <l>"),
    ("ms-rl", "microsoft", "microsoft reciprocal <l>"),
    ("ms-pl", "ms", "ms pl"),
    ("ms-rl", "ms", "ms rl"),
    ("upl-1", "license licence", "universal permissive <l>"),
    ("upl-1", "upl", "upl 1 0"),
    ("qpl-1", "qt", "qt public <l>"),
    ("sissl", "sissl", "sissl"),
    ("spl-1", "license licence", "sun public <l>"),
    ("npl-1", "netscape", "netscape public <l>"),
    ("rpsl-1", "realnetworks", "realnetworks public source <l>"),
    ("sspl-1", "sspl", "sspl(?: 1 0)?"),
    ("sspl-1", "license licence", "server side public <l>"),
    ("license licence", "elastic", "elastic <l>"),
    ("elastic-2", "elastic", "elastic(?: <l>)?<w>2 0"),
    ("busl-1", "busl", "busl 1 1"),
    ("busl-1", "license licence", "business source <l>"),
    ("polyform", "polyform", "polyform [^ ]+ <l>"),
    ("openrail", "openrail", "openrail"),
    ("openrail-m", "openrail", "(?:creativeml )?openrail m"),
    ("llama", "llama", "llama [234](?: [123])? community <l>"),
    ("afl-3", "academic", "academic free <l>(?:<v>3 0)?"),
    ("ecl", "license licence", "educational community <l>"),
    ("ecl-2", "license licence", "educational community <l><w>2(?: 0)?"),
    ("osl", "license licence", "open software <l>"),
    ("osl-3", "osl", "osl 3 0"),
    ("cecill", "cecill", "cecill"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cecill-2", "cecill", "cecill 2 [01]"),
    ("eupl", "license licence", "european union public <l>"),
    ("eupl-1", "license licence", "european union public <l><w>1(?: [012])?"),
    ("eupl-1", "eupl", "eupl<w>1 [012]"),
    ("ogl", "license licence", "open government <l>"),
    ("ogl-3", "license licence", "open government <l><w>3(?: 0)?"),
    ("nasa-1", "nasa", "nasa open source agreement"),
    # Licenses of data
    ("odbl-1", "odbl", "odbl"),
    ("odbl-1", "license licence", "open database <l>"),
    ("odc-by-1", "odc", "odc by"),
    ("odc-by-1", "license licence", "open data commons attribution <l>"),
    ("pddl-1", "pddl", "pddl"),
    ("pddl-1", "license licence", "public domain dedication and <l>"),
    ("cdla-permissive", "cdla", "cdla permissive"),
    ("cdla-sharing", "cdla", "cdla sharing"),
]

#: What notices, permissions and conditions say, where the name of the license may be missing.
TEXTS = [
    ("gpl-1", "gnu", "gnu general public <l> as published by the free software foundation either version 1"),
    ("gpl-2", "gnu", "gnu general public <l> as published by the free software foundation (?:either )?version 2"),
    ("gpl-3", "gnu", "gnu general public <l> as published by the free software foundation (?:either )?version 3"),
    ("gpl-2", "gnu", "version 2 of the gnu general public <l>"),
    ("gpl-3", "gnu", "version 3 of the gnu general public <l>"),
    ("lgpl-2", "gnu", "gnu (?:lesser|library) general public <l> as published by the free software foundation "
                      "(?:either )?version 2(?: 1)?"),
    ("lgpl-3", "gnu", "gnu lesser general public <l> as published by the free software foundation "
                      "(?:either )?version 3"),
    ("agpl-3", "gnu", "gnu affero general public <l> as published by the free software foundation "
                      "(?:either )?version 3"),
    ("gfdl-1", "gnu", "under the terms of the gnu free documentation <l> version 1 [123]"),
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software "
                      "and associated documentation files"),
    ("mit", "sublicense", "to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("isc", "hereby", "permission to use copy modify and or distribute this software for any purpose with or without "
                      "fee is hereby granted"),
    ("hpnd", "hereby", "permission to use copy modify and distribute this software and its documentation for any "
                       "purpose (?:and )?without fee is hereby granted"),
    ("boost-1", "hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy "
                          "of the software and accompanying documentation"),
    ("ofl-1", "hereby", "permission is hereby granted free of charge to any person obtaining a copy "
                        "of the font software"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are "
                              "permitted"),
    ("bsd", "redistributions", "redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-3", "endorse", "neither the names? of (?:[^ ]+ ){1,20}may be used to endorse or promote products"),
    ("bsd-4", "advertising", "all advertising materials mentioning features or use of this software must display"),
    ("apache-2", "apache", "licensed under the apache <l> version 2 0 the <l> you may not use this file"),
    ("apache-2", "apache", "apache org <l>s <l> 2 0"),
    ("apache-1", "apache", "this product includes software developed by the apache (?:group|software foundation)"),
    ("mpl-1", "mozilla", "subject to the mozilla public <l> version 1 [01]"),
    ("mpl-2", "mozilla", "subject to the terms of the mozilla public <l> v 2 0"),
    ("epl-1", "eclipse", "terms of the eclipse public <l> v1 0"),
    ("epl-2", "eclipse", "terms of the eclipse public <l> (?:v ?)?2 0"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck", "do what the fuck you want to(?: public <l>)?"),
    ("cc0", "waived", "waived all copyright and related or neighboring rights"),
    ("public-domain", "domain", "(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("proprietary", "confidential", "confidential and proprietary"),
    ("proprietary", "unauthorized unauthorised",
     "unauthori[sz]ed copying of this file via any medium is strictly prohibited"),
]

#: Names that are also other things, so they count only in one of the forms below.
SHORT_NAMES = [
    ("mit", "mit", "mit"),
    ("isc", "isc", "isc"),
    ("x11", "x11", "x11"),
    ("zlib", "zlib", "zlib"),
    ("bsd", "bsd", "bsd"),
    ("apache", "apache", "apache"),
    ("ncsa", "ncsa", "ncsa"),
    ("mpl", "mpl", "mpl"),
    ("epl", "epl", "epl"),
    ("postgresql", "postgresql", "postgresql"),
]

#: Ways to say that a name is that of a license.
FORMS = [
    "spdx <l> identifier {}",
    "(?:licensed|released|distributed|published) under (?:the )?(?:terms of (?:the )?)?{}",
    "<l>s? {}",
    "{}(?: style)? licen[sc]ed?",
]
