SELECT * FROM unmatched_history WHERE phone <> '' AND phone IN (SELECT phone FROM phone_searches)
