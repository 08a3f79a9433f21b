"""The roster of heard radios and the contact lists derived from it."""
