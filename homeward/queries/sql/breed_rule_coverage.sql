SELECT rules.rule_no, keyword, rules.breed_group, coalesce(sum(stays), 0)::BIGINT AS matched_stays,
    coalesce(sum(stays) FILTER (breeds.rule_no = rules.rule_no), 0)::BIGINT AS decided_stays
FROM breed_keywords rules
LEFT JOIN {{classify_breeds}} breeds
    ON if(whole_text, lower(breed_clean) = keyword, contains(lower(breed_clean), keyword))
WHERE taxonomy = 'training'
GROUP BY 1, 2, 3
