-- uses: money_breakdowns
SELECT * EXCLUDE (money_kind) FROM money_breakdowns WHERE money_kind = 'cost'
