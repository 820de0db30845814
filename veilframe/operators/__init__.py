"""DataFrame operators: vocabulary picks, fakes, rules, the masking projection,
change-feed operators, identity groups, dense serials and the
column classifier."""
