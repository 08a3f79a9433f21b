"""Usage reports on talkgroups, radios and repeaters."""
