"""Default translations, used when a chain does not provide its own."""

# Maps each text key to its (English, Serbian) translations.
DEFAULT_TRANSLATIONS = {
    "weekly_title": ("The Week in Sales", "Prodaja ove sedmice"),
    "total_revenue": ("Revenue", "Prihod"),
    "total_qty": ("Units sold", "Prodato komada"),
    "avg_daily": ("Revenue per open day", "Prihod po radnom danu"),
    "top_seller": ("Earned most", "Najveći prihod"),
    "slow_mover": ("Earned least", "Najmanji prihod"),
    "rising_star": ("Grew fastest", "Najbrži rast"),
    "menu_title": ("How the Menu Is Doing", "Kako stoji jelovnik"),
    "best_items": ("Strongest items", "Najjače stavke"),
    "worst_items": ("Weakest items", "Najslabije stavke"),
    "categories": ("Category mix", "Udeo kategorija"),
    "advice": ("Advice", "Saveti"),
    "day_0": ("Monday", "Ponedeljak"),
    "day_1": ("Tuesday", "Utorak"),
    "day_2": ("Wednesday", "Sreda"),
    "day_3": ("Thursday", "Četvrtak"),
    "day_4": ("Friday", "Petak"),
    "day_5": ("Saturday", "Subota"),
    "day_6": ("Sunday", "Nedelja"),
    "action_promote": ("FEATURE", "IZDVOJITI"),
    "action_discount": ("LOWER THE PRICE", "SNIZITI CENU"),
    "action_remove": ("RETIRE", "POVUĆI"),
    "reason_top": (
        "A leading earner at €{revenue} from {sold} units",
        "Među vodećima: €{revenue} od {sold} komada",
    ),
    "reason_discount": (
        "{sold} units show demand, but they earned only €{revenue}",
        "Potražnje ima ({sold} komada), ali je prihod samo €{revenue}",
    ),
    "reason_remove": (
        "Little demand: {sold} units for €{revenue}",
        "Slaba potražnja: {sold} komada za €{revenue}",
    ),
    "reason_weekend": (
        "A weekend day moves {ratio} times the units of a workday",
        "Vikendom ide {ratio} puta više nego radnim danom",
    ),
    "default_item": ("House Special", "Specijalitet kuće"),
    "default_daily_special": ("Made fresh in our kitchen.", "Sveže iz naše kuhinje."),
    "default_top_seller": ("", ""),
    "default_weekend_promo": (
        "Our regulars swear by it.",
        "Stalni gosti ga preporučuju.",
    ),
    "post_daily_special": (
        "The kitchen recommends {item} today.\n{description}\n\n#{tag} #DishOfTheDay",
        "Kuhinja danas preporučuje: {item}.\n{description}\n\n#{tag} #JeloDana",
    ),
    "post_top_seller": (
        "You have ordered {item} {sold} times. Nothing else comes close.\n\n#{tag} #MostOrdered",
        "{item} ste naručili {sold} puta. Nema mu premca.\n\n#{tag} #Najtraženije",
    ),
    "post_weekend_promo": (
        "Save a seat for {item} on Saturday or Sunday.\n{description}\n\n#{tag} #WeekendTable",
        "U subotu i nedelju čeka vas {item}.\n{description}\n\n#{tag} #VikendTrpeza",
    ),
    "prompt_daily_special": (
        "In English and in at most 150 words, announce {item} as a restaurant's dish of the day,"
        " with emojis and hashtags. The dish: {description}",
        "In Serbian and in at most 150 words, announce {item} as a restaurant's dish of the day,"
        " with emojis and hashtags. The dish: {description}",
    ),
    "prompt_top_seller": (
        "In English and in at most 150 words, thank a restaurant's guests for {sold} orders of"
        " {item}, with emojis and hashtags. The dish: {description}",
        "In Serbian and in at most 150 words, thank a restaurant's guests for {sold} orders of"
        " {item}, with emojis and hashtags. The dish: {description}",
    ),
    "prompt_weekend_promo": (
        "In English and in at most 150 words, invite a restaurant's guests to have {item} this"
        " weekend, with emojis and hashtags. The dish: {description}",
        "In Serbian and in at most 150 words, invite a restaurant's guests to have {item} this"
        " weekend, with emojis and hashtags. The dish: {description}",
    ),
}
