-- The trials with drug and sponsor in their canonical spelling.
SELECT * REPLACE (lower(trim(drug, ' ')) AS drug, lower(trim(sponsor, ' ')) AS sponsor),
       if(enrollment >= 0, enrollment, NULL) AS known_enrollment
FROM trials
