-- One row with the routing suffix and the aliases that turn a destination label into a talkgroup.
SELECT
    '(?is)(~2)?(-[0-9]+|\.CC(\..*)?)\z' AS routing_suffix,
    [
        ['Audio Test 2', 'Audio Test'],
        ['BC 1', 'BC'],
        ['Bridge 2', 'Bridge'],
        ['California 1', 'California'],
        ['Cascades 1', 'Cascades'],
        ['I.84', 'I-84 2'],
        ['Idaho 1', 'Idaho'],
        ['Inland 1', 'Inland'],
        ['Oregon 1', 'Oregon'],
        ['PNWR 2', 'PNWR'],
        ['Parrot 1', 'Parrot'],
        ['SoCal 2', 'SoCal']
    ] AS aliases
