SELECT s.phone AS searched_phone, m.*
FROM (SELECT DISTINCT phone FROM phone_searches WHERE phone <> '') s
JOIN matched_history m ON s.phone IN (affected_phone, volunteer_phone)
