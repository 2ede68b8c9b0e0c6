"""Signatures of licenses, as patterns over lower-case words joined by single spaces.

Within each table the more specific license comes first. ``V`` in a pattern stands for the ways to
write a version: "gpl 3", "gplv3", "gpl v3" and "gpl version 3".
"""

#: Phrases that are always reported, also within a longer signature: label, phrase.
FIXED = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

#: Label, SPDX identifier in words, a keyword that every use of the name has, and the name.
NAMES = [
    ("agpl-3", "agpl 3 0", "agpl", r"(?:gnu )?agplV3(?: 0)?"),
    ("agpl-3", "agpl 3 0 or later", "affero general public licen", r"(?:gnu )?affero general public licen[sc]eV3(?: 0)?"),
    ("agpl-1", "agpl 1 0", "affero general public licen", r"affero general public licen[sc]eV1(?: 0)?"),
    ("agpl", "agpl", "affero general public licen", r"(?:gnu )?affero general public licen[sc]e"),
    ("lgpl-3", "lgpl 3 0", "lgpl", r"(?:gnu )?lgplV3(?: 0)?"),
    ("lgpl-3", "lgpl 3 0 or later", "lesser general public licen", r"(?:gnu )?lesser general public licen[sc]eV3(?: 0)?"),
    ("lgpl-2.1", "lgpl 2 1", "lgpl", r"(?:gnu )?lgplV2 1"),
    ("lgpl-2.1", "lgpl 2 1 or later", "lesser general public licen", r"(?:gnu )?lesser general public licen[sc]eV2 1"),
    ("lgpl-2", "lgpl 2 0", "library general public licen", r"(?:gnu )?library general public licen[sc]e(?:V2(?: 0)?)?"),
    ("lgpl", "lgpl", "lesser general public licen", r"(?:gnu )?lesser general public licen[sc]e"),
    ("gfdl-1.3", "gfdl 1 3", "free documentation licen", r"(?:gnu )?free documentation licen[sc]eV1 3"),
    ("gfdl-1.2", "gfdl 1 2", "free documentation licen", r"(?:gnu )?free documentation licen[sc]eV1 2"),
    ("gfdl", "gfdl", "free documentation licen", r"(?:gnu )?free documentation licen[sc]e"),
    ("gpl-3", "gpl 3 0", "gpl", r"(?:gnu )?gplV3(?: 0)?"),
    ("gpl-3", "gpl 3 0 or later", "general public licen", r"(?:gnu )?general public licen[sc]eV3(?: 0)?"),
    ("gpl-2", "gpl 2 0", "gpl", r"(?:gnu )?gplV2(?: 0)?"),
    ("gpl-2", "gpl 2 0 or later", "general public licen", r"(?:gnu )?general public licen[sc]eV2(?: 0)?"),
    ("gpl-1", "gpl 1 0", "general public licen", r"(?:gnu )?general public licen[sc]eV1(?: 0)?"),
    ("gpl", "gpl", "gnu general public licen", r"gnu general public licen[sc]e"),
    ("apache-2", "apache 2 0", "apache", r"(?:the )?apache(?: software)?(?: licen[sc]e)?V2(?: 0)?(?: licen[sc]e)?"),
    ("apache-1.1", "apache 1 1", "apache", r"(?:the )?apache(?: software)?(?: licen[sc]e)?V1 1"),
    ("apache-1", "apache 1 0", "apache", r"(?:the )?apache(?: software)?(?: licen[sc]e)?V1(?: 0)?"),
    ("apache", "apache", "apache licen", r"apache licen[sc]e"),
    ("mit-0", "mit 0", "mit no attribution", r"mit no attribution(?: licen[sc]e)?"),
    ("mit", "mit", "mit licen", r"mit licen[sc]e"),
    ("mit", "x11", "x11 licen", r"(?:mit )?x11 licen[sc]e"),
    ("mit", "mit modern variant", "expat licen", r"expat licen[sc]e"),
    ("bsd-4", "bsd 4 clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd|four clause bsd)(?: licen[sc]e)?"),
    ("bsd-3", "bsd 3 clause", "bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd)(?: licen[sc]e)?"),
    ("bsd-2", "bsd 2 clause", "bsd", r"(?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd)(?: licen[sc]e)"),
    ("bsd-0", "0bsd", "bsd", r"(?:0bsd|zero clause bsd|bsd zero clause)(?: licen[sc]e)?"),
    ("bsd", "bsd", "bsd licen", r"bsd licen[sc]e"),
    ("isc", "isc", "isc licen", r"isc licen[sc]e"),
    ("mpl-2", "mpl 2 0", "mozilla public licen", r"mozilla public licen[sc]eV2(?: 0)?"),
    ("mpl-1.1", "mpl 1 1", "mozilla public licen", r"mozilla public licen[sc]eV1 1"),
    ("mpl-1", "mpl 1 0", "mozilla public licen", r"mozilla public licen[sc]eV1(?: 0)?"),
    ("mpl", "mpl", "mozilla public licen", r"mozilla public licen[sc]e"),
    ("epl-2", "epl 2 0", "eclipse public licen", r"eclipse public licen[sc]eV2(?: 0)?"),
    ("epl-1", "epl 1 0", "eclipse public licen", r"eclipse public licen[sc]eV1(?: 0)?"),
    ("epl", "epl", "eclipse public licen", r"eclipse public licen[sc]e"),
    ("edl-1", "edl 1 0", "eclipse distribution licen", r"eclipse distribution licen[sc]e(?:V1(?: 0)?)?"),
    ("eupl-1.2", "eupl 1 2", "european union public licen", r"european union public licen[sc]eV1 2"),
    ("eupl-1.1", "eupl 1 1", "european union public licen", r"european union public licen[sc]eV1 1"),
    ("eupl", "eupl", "european union public licen", r"european union public licen[sc]e"),
    ("cddl-1.1", "cddl 1 1", "common development and distribution licen", r"common development and distribution licen[sc]eV1 1"),
    ("cddl-1", "cddl 1 0", "common development and distribution licen", r"common development and distribution licen[sc]e(?:V1(?: 0)?)?"),
    ("cpl-1", "cpl 1 0", "common public licen", r"common public licen[sc]e(?:V1(?: 0)?)?"),
    ("cpal-1", "cpal 1 0", "common public attribution licen", r"common public attribution licen[sc]e(?:V1(?: 0)?)?"),
    ("ipl-1", "ipl 1 0", "ibm public licen", r"ibm public licen[sc]e(?:V1(?: 0)?)?"),
    ("artistic-2", "artistic 2 0", "artistic licen", r"artistic licen[sc]eV2(?: 0)?"),
    ("artistic-1", "artistic 1 0", "artistic licen", r"artistic licen[sc]e(?:V1(?: 0)?)?"),
    ("bsl-1", "bsl 1 0", "boost software licen", r"boost software licen[sc]e(?:V1(?: 0)?)?"),
    ("busl-1.1", "busl 1 1", "business source licen", r"business source licen[sc]e(?:V1 1)?"),
    ("sspl-1", "sspl 1 0", "server side public licen", r"server side public licen[sc]e(?:V1(?: 0)?)?"),
    ("elastic-2", "elastic 2 0", "elastic licen", r"elastic licen[sc]e(?:V2(?: 0)?)?"),
    ("polyform-noncommercial", "polyform noncommercial 1 0 0", "polyform noncommercial", r"polyform noncommercial(?: licen[sc]e)?(?:V1(?: 0){0,2})?"),
    ("unlicense", "unlicense", "unlicense", r"the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl", r"wtfpl(?:V2)?"),
    ("wtfpl", "wtfpl 2", "what the fuck", r"do what the fuck you want to public licen[sc]e"),
    ("zlib", "zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("libpng", "libpng 2 0", "libpng licen", r"libpng licen[sc]e(?:V2(?: 0)?)?"),
    ("psf-2", "psf 2 0", "python software foundation licen", r"python software foundation licen[sc]e(?:V2(?: 0)?)?"),
    ("php-3", "php 3 01", "php licen", r"php licen[sc]e(?:V3(?: 01| 0)?)?"),
    ("ruby", "ruby", "ruby licen", r"ruby licen[sc]e"),
    ("openssl", "openssl", "openssl licen", r"openssl licen[sc]e"),
    ("postgresql", "postgresql", "postgresql licen", r"postgresql licen[sc]e"),
    ("ncsa", "ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)? licen[sc]e"),
    ("afl-3", "afl 3 0", "academic free licen", r"academic free licen[sc]e(?:V3(?: 0)?)?"),
    ("osl-3", "osl 3 0", "open software licen", r"open software licen[sc]e(?:V3(?: 0)?)?"),
    ("ms-pl", "ms pl", "microsoft public licen", r"microsoft public licen[sc]e"),
    ("ms-rl", "ms rl", "microsoft reciprocal licen", r"microsoft reciprocal licen[sc]e"),
    ("upl-1", "upl 1 0", "universal permissive licen", r"universal permissive licen[sc]e(?:V1(?: 0)?)?"),
    ("ofl-1.1", "ofl 1 1", "open font licen", r"(?:sil )?open font licen[sc]e(?:V1 1)?"),
    ("odbl-1", "odbl 1 0", "open database licen", r"open (?:data commons )?(?:open )?database licen[sc]e(?:V1(?: 0)?)?"),
    ("odc-by-1", "odc by 1 0", "open data commons attribution", r"open data commons attribution licen[sc]e(?:V1(?: 0)?)?"),
    ("pddl-1", "pddl 1 0", "public domain dedication and licen", r"public domain dedication and licen[sc]e"),
    ("cc0", "cc0 1 0", "cc0", r"(?:creative commons )?cc0(?:V1(?: 0)?)?"),
    ("cc0", "cc0", "creative commons zero", r"creative commons zero(?:V1(?: 0)?)?"),
    ("cc-by-nc-nd", "cc by nc nd 4 0", "cc by nc nd", r"cc by nc nd(?:V[1-4](?: [05])?)?"),
    ("cc-by-nc-sa", "cc by nc sa 4 0", "cc by nc sa", r"cc by nc sa(?:V[1-4](?: [05])?)?"),
    ("cc-by-nc", "cc by nc 4 0", "cc by nc", r"cc by nc(?:V[1-4](?: [05])?)?"),
    ("cc-by-nd", "cc by nd 4 0", "cc by nd", r"cc by nd(?:V[1-4](?: [05])?)?"),
    ("cc-by-sa", "cc by sa 4 0", "cc by sa", r"cc by sa(?:V[1-4](?: [05])?)?"),
    ("cc-by", "cc by 4 0", "cc by", r"cc byV[1-4](?: [05])?"),
    ("cc-by-nc-nd", "cc by nc nd 3 0", "creative commons attribution", r"creative commons attribution non ?commercial no ?deriv(?:ative|ative work)?s(?:V?[1-4](?: [05])?)?"),
    ("cc-by-nc-sa", "cc by nc sa 3 0", "creative commons attribution", r"creative commons attribution non ?commercial share ?alike(?:V[1-4](?: [05])?)?"),
    ("cc-by-nc", "cc by nc 3 0", "creative commons attribution", r"creative commons attribution non ?commercial(?:V[1-4](?: [05])?)?"),
    ("cc-by-nd", "cc by nd 3 0", "creative commons attribution", r"creative commons attribution no ?derivatives(?:V[1-4](?: [05])?)?"),
    ("cc-by-sa", "cc by sa 3 0", "creative commons attribution", r"creative commons attribution share ?alike(?:V[1-4](?: [05])?)?"),
    ("cc-by", "cc by 3 0", "creative commons attribution", r"creative commons attribution(?:V[1-4](?: [05])?)?"),
    ("cc", "cc", "creative commons licen", r"creative commons licen[sc]e"),
    ("openrail", "openrail", "openrail", r"(?:creativeml |bigscience )?openrail(?: m)?(?: licen[sc]e)?"),
]

#: Label and web address in words.
ADDRESSES = [
    ("agpl-3", "gnu org licenses agpl 3 0"), ("agpl", "gnu org licenses agpl"),
    ("lgpl-3", "gnu org licenses lgpl 3 0"), ("lgpl-2.1", "gnu org licenses lgpl 2 1"), ("lgpl", "gnu org licenses lgpl"),
    ("gfdl", "gnu org licenses fdl"),
    ("gpl-3", "gnu org licenses gpl 3 0"), ("gpl-2", "gnu org licenses gpl 2 0"), ("gpl", "gnu org licenses gpl"),
    ("apache-2", "apache org licenses license 2 0"),
    ("mit", "opensource org licenses mit"), ("bsd-3", "opensource org licenses bsd 3 clause"), ("bsd-2", "opensource org licenses bsd 2 clause"),
    ("isc", "opensource org licenses isc"), ("artistic-2", "opensource org licenses artistic 2 0"),
    ("mpl-2", "mozilla org mpl 2 0"), ("mpl", "mozilla org mpl"),
    ("epl-2", "eclipse org legal epl 2 0"), ("epl-1", "eclipse org legal epl v10"),
    ("bsl-1", "boost org license 1 0"), ("unlicense", "unlicense org"), ("ofl-1.1", "scripts sil org ofl"), ("wtfpl", "wtfpl net"),
    ("cc0", "creativecommons org publicdomain zero"), ("public-domain", "creativecommons org publicdomain mark"),
    ("cc-by-nc-nd", "creativecommons org licenses by nc nd"), ("cc-by-nc-sa", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons org licenses by nc"), ("cc-by-nd", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons org licenses by sa"), ("cc-by", "creativecommons org licenses by"),
    ("odbl-1", "opendatacommons org licenses odbl"), ("odc-by-1", "opendatacommons org licenses by"), ("pddl-1", "opendatacommons org licenses pddl"),
]

#: Label, a keyword that the passage has, and the passage: sentences of the license texts and common notices.
PASSAGES = [
    ("mit", "permission is hereby granted free of charge", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("bsd-4", "all advertising materials mentioning", r"all advertising materials mentioning features or use of this software"),
    ("bsd-3", "may be used to endorse or promote", r"neither the name of (?:\S+ ){1,12}may be used to endorse or promote products"),
    ("bsd", "redistribution and use in source and binary forms", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("isc", "permission to use copy modify and or distribute", r"permission to use copy modify and or distribute this software for any purpose"),
    ("zlib", "in no event will the authors be held liable", r"in no event will the authors be held liable for any damages arising from the use"),
    ("unlicense", "free and unencumbered software", r"this is free and unencumbered software released into the public domain"),
    ("bsl-1", "obtaining a copy of the software and accompanying documentation", r"obtaining a copy of the software and accompanying documentation covered by this license"),
    ("gpl", "under the terms of the gnu general public licen", r"redistribute it and or modify it under the terms of the gnu general public licen[sc]e"),
    ("lgpl", "under the terms of the gnu lesser general public licen", r"redistribute it and or modify it under the terms of the gnu lesser general public licen[sc]e"),
    ("mpl", "this source code form is subject to", r"this source code form is subject to the terms of the mozilla public licen[sc]e"),
    ("public-domain", "public domain", r"(?:released|placed|dedicated|is|are) (?:in|into|to) the public domain"),
    ("non-commercial", "commercial use", r"(?:for non ?commercial use only|no commercial use|commercial use is (?:prohibited|not permitted|forbidden))"),
    ("no-derivatives", "derivative works", r"no derivative works(?: are)?(?: allowed| permitted)?"),
    ("research-only", "research purposes only", r"for (?:\S+ ){0,3}research purposes only"),
    ("all-rights-reserved", "all rights reserved", r"all rights reserved"),
    ("proprietary", "proprietary and confidential", r"proprietary and confidential"),
    ("proprietary", "without the prior written permission", r"may (?:not )?be (?:reproduced|copied|distributed)(?: \S+){0,20} without the prior written permission"),
]
