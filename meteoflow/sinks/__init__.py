"""Writers: appends, replacements, CSV previews and the session's shared work folder."""
