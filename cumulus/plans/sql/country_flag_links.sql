SELECT name, code, 'https://flags.example.test/w320/' || lower(code) || '.png' AS link FROM dimension
