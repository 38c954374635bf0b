SELECT registration_id, city, lower(disponibility) AS disponibility FROM registrations
